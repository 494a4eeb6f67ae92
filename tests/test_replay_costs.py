"""A replay shuffles only rows affected by the replayed days, regardless of table size. Test pages are synthetic."""

from unittest.mock import patch
from gleanery.plans.prices import daily_cycle
from gleanery.plans.prices.daily_cycle import replay_daily_cycle, replay_days
from gleanery.sources.store import Store
from tests.samples import (
    ad_html_a,
    make_ad_url,
    make_date,
    make_listing,
    make_page,
    make_results_html_a,
)
from tests.support import (
    create_df,
    collect_query_metrics,
    collect_sorted_rows,
    settings,
    write_tables,
)

URL = make_ad_url(1)
SEARCH = "https://a.example/list"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_unreferenced_ads_are_not_shuffled(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fetched_pages=[
            make_page(1, "results", SEARCH, make_results_html_a(URL)),
            make_page(2, "price", URL, ad_html_a("1700")),
        ],
        listings=[make_listing(-ad_id, make_ad_url(ad_id)) for ad_id in range(5000)],
        prices=[
            (-ad_id, make_ad_url(ad_id), make_date(1), 1800) for ad_id in range(5000)
        ],
    )
    with (
        settings(NO_BROADCAST_CONF),
        patch.object(
            daily_cycle, "screen_checks", wraps=daily_cycle.screen_checks
        ) as screen_checks_spy,
        patch.object(
            Store, "commit", autospec=True, side_effect=Store.commit
        ) as commit_spy,
    ):
        history_df = replay_daily_cycle(spark, data_dir)
        updated_listings_df = commit_spy.call_args.args[1]["listings"].rows
        assert (
            collect_query_metrics(screen_checks_spy.call_args.args[0])["shuffled"] < 500
        )
        assert collect_query_metrics(updated_listings_df)["shuffled"] < 500
    assert collect_sorted_rows(history_df.filter("origin != 'stored'")) == [
        (2, URL, make_date(30), 1700, "check")
    ]
    assert collect_sorted_rows(updated_listings_df.select("url", "date_last_seen")) == [
        (URL, make_date(30))
    ]


def test_pages_are_deduplicated_and_null_urls_never_match(target):
    pages = [
        make_page(1, "results", SEARCH, make_results_html_a(URL)),
        make_page(2, "price", make_ad_url(2), ad_html_a("1700"), request_url=URL),
        make_page(3, "price", URL, ad_html_a("auf Anfrage")),
        make_page(4, "price", URL, ad_html_a("1600"), request_url=None),
        {**make_page(5, "price", URL, ad_html_a("1500")), "url": None},
        make_page(6, "ad", make_ad_url(6), None),
        make_page(7, "results", SEARCH, "<div>" * 6000),
    ]
    listings_df = create_df(
        [
            make_listing(-1, URL),
            make_listing(-2, None, seen=30),
            make_listing(-3, make_ad_url(3)),
        ],
        "listings",
    )
    prices_df = create_df(
        [(-1, make_ad_url(2), make_date(1), 1800), (-2, None, make_date(1), 1800)],
        "prices",
    )
    with settings(NO_BROADCAST_CONF):
        store = replay_days(
            create_df(pages * 2, "fetched_pages"), listings_df, prices_df, target
        )
    assert collect_sorted_rows(store.read("prices").select("seq", "price_chf")) == [
        (-1, 1800),
        (-2, 1800),
        (2, 1700),
    ]
    last_seen_df = store.read("listings").select("seq", "date_last_seen")
    assert collect_sorted_rows(last_seen_df) == [
        (-1, make_date(30)),
        (-2, make_date(30)),
        (-3, make_date(1)),
    ]
    reject_reasons_df = store.read("rejected_checks").select("seq", "reject_reason")
    assert collect_sorted_rows(reject_reasons_df) == [
        (3, "bad_price"),
        (5, "no_history"),
    ]
    assert collect_sorted_rows(store.read("rejected_items").select("seq")) == [(6,)]
    assert collect_sorted_rows(store.read("skipped_pages").select("seq")) == [(7,)]
