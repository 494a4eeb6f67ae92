"""Tests for crawling from seed searches, using a small set of synthetic pages."""

import pytest

from gleanery.plans.crawl.seeded import crawl_from_seeds
from gleanery.sources.store import Store
from gleanery.sql import load_query
from tests.samples import (
    ad_html_a,
    ad_html_b,
    make_ad_url,
    make_date,
    make_listing,
    make_page,
    make_results_html_a,
    make_results_html_b,
)
from tests.support import assert_matches_sql, assert_same_rows, stopping, write_tables

A = "https://a.example/zh?pn={}".format
B = "https://b.example/{}".format
PAGES = [
    make_page(1, "start", A(1), ""),
    make_page(
        2,
        "start",
        A(1),
        make_results_html_a(
            "/ad/1?y=1&x=2", "/ad/9", "//other.example/ad/3", last_page="3"
        ),
    ),
    make_page(3, "start", A(1), make_results_html_a("/ad/4")),
    make_page(
        4,
        "results",
        A(2),
        make_results_html_a("/ad/1?z=1", "/ad/2", last_page="7"),
        on=31,
    ),
    make_page(5, "ad", make_ad_url("1?x=2&y=1#top"), ad_html_a()),
    make_page(6, "ad", make_ad_url("1?z=1"), ad_html_a("1900")),
    make_page(7, "ad", make_ad_url(2), ad_html_a(zip_code="90")),
    make_page(8, "ad", make_ad_url(4), ad_html_a()),
    make_page(
        10,
        "start",
        B("zh"),
        make_results_html_b(next_page="shared"),
        run_id=2,
        canton=None,
    ),
    make_page(
        11,
        "start",
        B("be"),
        make_results_html_b(next_page="shared"),
        run_id=2,
        canton=None,
    ),
    make_page(
        12,
        "results",
        B("shared"),
        make_results_html_b("ad/5", "ad/6", next_page="zh"),
        run_id=2,
        canton=None,
    ),
    make_page(13, "ad", make_ad_url(5, "b"), ad_html_b(), run_id=2, canton=None),
    make_page(
        14,
        "results",
        B("unlinked"),
        make_results_html_b(make_ad_url(9)),
        run_id=2,
        on=40,
    ),
]
TABLES = {
    "portals": [
        ("a", "a.example", "https://a.example/{slug}?pn={page}"),
        ("b", "b.example", B("{slug}")),
    ],
    "search_regions": [("a", "zh", "ZH"), ("b", "zh", "ZH"), ("b", "be", "BE")],
    "fetched_pages": PAGES * 2,
    "listings": [make_listing(0, make_ad_url(9))],
}


def test_crawl_stores_only_reachable_ads_and_requests_missing_pages(
    spark, tmp_path, target
):
    folder = write_tables(tmp_path, **TABLES)
    with stopping(target, after_commit=False), pytest.raises(OSError, match="stopped"):
        crawl_from_seeds(spark, folder, target)
    outcomes = crawl_from_seeds(spark, folder, target).toArrow()
    assert_matches_sql(outcomes, folder, load_query("crawl_from_seeds"))
    expected = [
        (A(1), 0, "ZH", 2, "followed"),
        (A(2), 1, "ZH", 4, "followed"),
        (A(3), 1, "ZH", None, "unanswered"),
        (make_ad_url("1?x=2&y=1"), 1, "ZH", 5, "inserted"),
        (make_ad_url("1?z=1"), 2, "ZH", 6, "known"),
        (make_ad_url(2), 2, "ZH", 7, "bad_zip"),
        (B("zh"), 0, "ZH", 10, "followed"),
        (B("be"), 0, "BE", 11, "followed"),
        (B("shared"), 1, "BE", 12, "followed"),
        (B("ad/5"), 2, "BE", 13, "inserted"),
        (B("ad/6"), 2, "BE", None, "unanswered"),
    ]
    assert_same_rows(outcomes.drop_columns(["run_id", "portal"]), expected)

    crawl_from_seeds(spark, folder, target)
    store = Store(spark, target)
    listings_df = store.read("listings").select("url", "canton", "date_last_seen")
    assert_same_rows(
        listings_df,
        [
            (make_ad_url(9), "SG", make_date(30)),
            (make_ad_url(1), "SG", make_date(31)),
            (B("ad/5"), "BE", make_date(30)),
        ],
    )
    assert_same_rows(
        store.read("prices"),
        [
            (5, make_ad_url(1), make_date(30), 1850),
            (13, B("ad/5"), make_date(30), 1850),
        ],
    )
    assert_same_rows(
        store.read("rejected_items").select("seq", "reject_reason"), [(7, "bad_zip")]
    )
    assert_same_rows(
        store.read("open_requests"),
        [
            (1, "a", "results", A(3), A(1), A("{page}"), "ZH"),
            (2, "b", "ad", B("ad/6"), B("be"), None, "BE"),
        ],
    )
