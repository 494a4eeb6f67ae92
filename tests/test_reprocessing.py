"""Fixed layouts and user-defined stages are applied to the stored tables by every job."""

import random

import pytest
from gleanery.plans.ads.reprocessing import reextract_archive, release_quarantined_ads
from gleanery.plans.crawl.archive import archive_pages
from gleanery.plans.crawl.layouts import LAYOUTS
from gleanery.plans.prices.daily_cycle import replay_daily_cycle
from gleanery.sources.store import Store
from gleanery.streaming.ads import stream_ingest_listings, track_streamed_ads
from tests.samples import (
    ad_html_a,
    ad_html_b,
    make_ad_url,
    make_date,
    make_listing,
    make_noon_timestamp,
    make_page,
    make_results_html_a,
)
from tests.support import create_df, collect_sorted_rows, stopping, write_tables

URL = make_ad_url(1)


def test_reextraction_reports_changed_fields_for_all_versions_without_writing(
    spark, tmp_path, target
):
    versions = [
        ad_html_a().replace("Stockwerk", "Etage"),
        ad_html_a("1’900"),
        ad_html_a(),
        "<<a",
    ]
    pages = [
        make_page(seq, "price", URL, html, on=seq)
        for seq, html in enumerate(versions, 1)
    ]
    pages.append(
        make_page(
            5, "ad", make_ad_url(2, "b"), ad_html_b().replace("Miete", "Mietzins")
        )
    )
    archive_pages(create_df(pages, "fetched_pages"), target)
    assert collect_sorted_rows(reextract_archive(spark, str(tmp_path), target)) == [
        (URL, 1, 1, "a", "floor", None, "2. Stock"),
        (URL, 2, 2, "a", "price_chf", "1’900", "1900"),
        (make_ad_url(2, "b"), 1, 5, "b", "price_chf", None, "1850"),
    ]
    assert reextract_archive(
        spark, str(tmp_path), target, new_layouts=LAYOUTS
    ).isEmpty()
    assert Store(spark, target).version == 1


def test_release_inserts_ads_once_and_updates_reject_reasons(spark, tmp_path, target):
    page_without_canton = make_page(
        5, "ad", make_ad_url(5, "b"), ad_html_b(), canton=None
    )
    pages = [
        make_page(1, "ad", URL, ad_html_a("1’850")),
        make_page(2, "ad", URL, ad_html_a("1’900")),
        make_page(3, "ad", make_ad_url(3), ad_html_a("1’850")),
        make_page(4, "ad", make_ad_url(4), ad_html_a("1’850", zip_code="CH")),
        page_without_canton,
        make_page(
            6, "results", "https://a.example/list", make_results_html_a(URL), on=33
        ),
    ]
    request = {
        **page_without_canton,
        "request_id": 1,
        "canton": "BE",
        "issued_at": make_noon_timestamp(30),
    }
    folder = write_tables(
        tmp_path,
        fetched_pages=pages,
        crawl_requests=[request],
        listings=[make_listing(0, make_ad_url(3))],
    )
    with stopping(target, after_commit=True), pytest.raises(OSError, match="stopped"):
        release_quarantined_ads(spark, folder, target)
    assert collect_sorted_rows(
        release_quarantined_ads(spark, folder, target).drop("url")
    ) == [
        (1, "bad_price", "released", "SG", 1850, make_date(33)),
        (2, "bad_price", "duplicate", "SG", 1900, None),
        (3, "bad_price", "known", "SG", 1850, None),
        (4, "bad_price", "bad_zip", "SG", 1850, None),
        (5, "no_location", "released", "BE", 1850, make_date(30)),
    ]
    assert collect_sorted_rows(
        release_quarantined_ads(spark, folder, target).select("seq", "outcome")
    ) == [(4, "bad_zip")]
    store = Store(spark, target)
    assert collect_sorted_rows(
        store.read("listings").select("seq", "date_scraped")
    ) == [(0, make_date(1)), (1, make_date(30)), (5, make_date(30))]
    assert collect_sorted_rows(store.read("prices")) == [
        (1, URL, make_date(30), 1850),
        (5, make_ad_url(5, "b"), make_date(30), 1850),
    ]
    quarantined_df = store.read("quarantined_pages").select(
        "seq", "reject_reason", "bad_text", "html"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (4, "bad_zip", "CH", pages[3]["html"])
    ]
