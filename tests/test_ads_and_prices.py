"""Tests for the tables written by the ingest and price jobs, including interrupted runs and reruns."""

import json
from pathlib import Path

import pytest
from gleanery.plans.ads.selector_learning import (
    choose_best_selectors,
    apply_learned_selectors,
    count_selector_votes,
)
from gleanery.plans.ads.validation import export_item_feed, quarantine_ad_pages
from gleanery.plans.crawl.archive import (
    VERSION_COLUMNS,
    archive_page_versions,
    archive_pages,
    read_archived_pages,
)
from gleanery.plans.crawl.layouts import LAYOUT_B
from gleanery.plans.crawl.requests import (
    filter_new_links,
    plan_next_requests,
    filter_seen_links,
)
from gleanery.plans.crawl.routes import follow_pagination, merge_moved_ads
from gleanery.plans.prices.checks import extract_price_checks
from gleanery.plans.prices.daily_cycle import replay_daily_cycle, replay_days
from gleanery.plans.prices.history import current_rents
from gleanery.sources.store import Store
from gleanery.sql import load_query
from tests.samples import (
    ad_html_a,
    ad_html_b,
    make_ad_url,
    generate_edge_case_tables,
    make_date,
    make_item,
    make_listing,
    make_page,
    make_results_html_a,
    make_results_html_b,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    settings,
    write_tables,
)

URL = make_ad_url(1)
SEARCH_URL = "https://a.example/list"


def test_replay_tracks_price_changes_and_last_seen_date_for_one_ad(target):
    pages = [
        make_page(1, "ad", URL, ad_html_a("1800"), on=1),
        make_page(2, "price", URL, ad_html_a("1800"), on=2),
        make_page(3, "results", SEARCH_URL, make_results_html_a(URL, URL), on=3),
        make_page(4, "price", URL, ad_html_a("1750"), on=4),
        make_page(5, "price", URL, ad_html_a("1800"), on=9),
        make_page(6, "price", URL, ad_html_a("1700"), on=10),
        make_page(7, "price", URL, ad_html_a("1700"), on=20),
        make_page(8, "results", SEARCH_URL, make_results_html_a(URL), on=20),
    ]
    store = replay_days(
        create_df(pages, "fetched_pages"),
        create_df([], "listings"),
        create_df([], "prices"),
        target,
        days_per_commit=4,
    )
    assert collect_sorted_rows(store.read("prices").select("seq", "price_chf")) == [
        (1, 1800),
        (4, 1750),
        (5, 1800),
        (7, 1700),
    ]
    assert collect_sorted_rows(
        store.read("listings").select("price_chf", "date_last_seen")
    ) == [(1800, make_date(20))]
    assert (store.version, store.progress) == (2, {"last_finished_day": "2024-01-20"})


def replay_pages_sequentially(data_dir: str) -> tuple[list, dict]:
    """Return the expected price history and last-seen dates by processing one page at a time.

    Within each day, portal a is processed first, then portal b, then the price checks.
    """
    connection = connect_duckdb(data_dir)
    history = connection.sql("SELECT *, 'stored' FROM prices").fetchall()
    latest_prices = {
        url: (event_date, seq, price)
        for seq, url, event_date, price in connection.sql(
            load_query("latest_prices")
        ).fetchall()
    }
    last_seen = dict(
        connection.sql(
            "SELECT url, max(date_last_seen) FROM listings GROUP BY url"
        ).fetchall()
    )
    events_sql = f"""
        WITH items AS ({load_query("page_items")})
        SELECT i.date_scraped, portal, 'ad', seq, i.url, j.price_chf, NULL
        FROM items i JOIN ({load_query("judged_items")}) j USING (seq) WHERE reject_reason IS NULL
        UNION SELECT day, portal, 'link', seq, url, NULL, NULL FROM ({load_query("sightings")})
        UNION SELECT date, 'checks', 'check', seq, c.url, price_chf, request_url
        FROM ({load_query("extract_check_prices")}) c JOIN fetched_pages USING (seq) WHERE price_chf IS NOT NULL
        ORDER BY ALL"""
    for event_date, _, kind, seq, url, price, request_url in connection.sql(
        events_sql
    ).fetchall():
        if kind == "ad" and url not in last_seen:
            last_seen[url] = event_date
            latest_prices[url] = max(
                latest_prices.get(url, ()), (event_date, seq, price)
            )
            history.append((seq, url, event_date, price, "opening"))
        elif kind == "link" and url in last_seen:
            last_seen[url] = max(last_seen[url], event_date)
        elif (
            kind == "check"
            and request_url in last_seen
            and (event_date - last_seen[request_url]).days < 7
        ):
            if (
                url in latest_prices
                and (event_date, seq) > latest_prices[url][:2]
                and price != latest_prices[url][2]
            ):
                latest_prices[url] = (event_date, seq, price)
                history.append((seq, url, event_date, price, "check"))
    return history, last_seen


@pytest.mark.parametrize("tables", ["supplied", "awkward", "awkward with a stop"])
def test_batch_replay_matches_sequential_replay(spark, tmp_path, target, tables):
    data_dir = (
        get_data_dir("sf0.01")
        if tables == "supplied"
        else write_tables(tmp_path / "data", **generate_edge_case_tables(2))
    )
    if tables.endswith("stop"):
        replay_daily_cycle(spark, data_dir, target, last_day=make_date(30))
    history, last_seen = replay_pages_sequentially(data_dir)
    assert {row[-1] for row in history} == {"stored", "opening", "check"}
    for _ in range(2):
        assert_same_rows(replay_daily_cycle(spark, data_dir, target), history)
    store = Store(spark, target)
    assert_same_rows(store.read("prices").fillna({"origin": "stored"}), history)
    assert (
        dict(
            store.read("listings")
            .groupBy("url")
            .agg({"date_last_seen": "max"})
            .collect()
        )
        == last_seen
    )


def test_feed_is_unescaped_utf8_with_explicit_nulls_and_overwrites_previous_export(
    spark, tmp_path, target
):
    for seq in (1, 2):
        export_item_feed(
            spark,
            write_tables(
                tmp_path / str(seq), raw_listings=[make_item(seq, URL, city="Zürich")]
            ),
            target,
        )
    (feed_dir,) = Store(spark, target).folders("item_feed")
    (line,) = "".join(
        file.read_text("utf-8") for file in Path(feed_dir).glob("*.json")
    ).splitlines()
    assert all(
        part in line
        for part in (
            '"seq":2',
            '"city":"Zürich"',
            '"floor":null',
            '"date_scraped":"2024-01-30"',
        )
    )


def test_quarantine_and_archive_deduplicate_html(spark, tmp_path, target):
    valid_html = ad_html_a()
    invalid_html = ad_html_a(zip_code="CH-80")
    pages = [
        make_page(seq, "ad", URL, html, on=seq)
        for seq, html in enumerate(
            [valid_html, valid_html, invalid_html, valid_html], 1
        )
    ]
    data_dir = write_tables(tmp_path / "data", fetched_pages=pages * 2)
    for _ in range(2):
        quarantine_ad_pages(spark, data_dir, target)
        archive_page_versions(spark, data_dir, target)
    store = Store(spark, target)
    assert collect_sorted_rows(
        store.read("quarantined_pages").select("seq", "bad_text", "html")
    ) == [(3, "CH-80", invalid_html)]
    assert collect_sorted_rows(store.read("page_versions").select("seq", "html")) == [
        (1, valid_html),
        (3, invalid_html),
        (4, valid_html),
    ]
    (archive_dir,) = store.folders("page_versions")
    assert (
        len(list(Path(archive_dir).glob("first_date=*")))
        == spark.read.parquet(archive_dir).count()
        == 3
    )


def test_request_plan_overwrites_only_its_own_run(spark, tmp_path, target):
    for seq, run_id in enumerate([1, 2, 1]):
        pages = [
            make_page(
                seq,
                "results",
                SEARCH_URL,
                make_results_html_a(make_ad_url(seq)),
                run_id=run_id,
            )
        ]
        data_dir = write_tables(
            tmp_path / str(seq), fetched_pages=pages, portals=[("a", "a.example", "")]
        )
        plan_next_requests(spark, data_dir, target)
    assert collect_sorted_rows(
        Store(spark, target).read("requests").select("run_id", "request_url")
    ) == [(1, make_ad_url(2)), (2, make_ad_url(1))]


def test_empty_request_plan_clears_previous_plan_for_run(spark, tmp_path, target):
    tables = {
        "fetched_pages": [
            make_page(1, "results", SEARCH_URL, make_results_html_a(URL))
        ],
        "portals": [("a", "a.example", "")],
    }
    assert (
        plan_next_requests(
            spark, write_tables(tmp_path / "before", **tables), target
        ).count()
        == 1
    )
    plan_next_requests(
        spark,
        write_tables(tmp_path / "after", **tables, listings=[make_listing(2, URL)]),
        target,
    )
    assert Store(spark, target).read("requests").isEmpty()


def test_links_are_either_new_or_seen():
    links = create_df([("old",), ("old",), ("new",)], "link_key STRING")
    listings = create_df([("old",)] * 2, "url STRING")
    assert collect_sorted_rows(filter_new_links(links, listings)) == [("new",)]
    assert collect_sorted_rows(filter_seen_links(links, listings)) == [("old",)] * 2


def test_learned_selectors_extract_prices_from_redesigned_pages():
    urls = {ad_id: make_ad_url(ad_id, "b") for ad_id in range(1000, 1006)}
    listings = create_df(
        [make_listing(ad_id, url, price_chf=ad_id) for ad_id, url in urls.items()],
        "listings",
    )
    original_pages = [
        make_page(ad_id, "price", url, ad_html_b(f"{ad_id}.–"), on=30)
        for ad_id, url in urls.items()
    ]
    redesigned_pages = [
        make_page(
            -row["seq"],
            "price",
            row["url"],
            row["html"].replace("Miete:", "Zins &amp; mehr"),
            on=31,
        )
        for row in original_pages
    ]
    malformed_pages = [
        make_page(1, "price", urls[1000], None, on=31),
        make_page(2, "price", urls[1001], '<p>\x01"<b>wait', on=31),
    ]
    selectors = choose_best_selectors(
        count_selector_votes(
            create_df(
                original_pages + redesigned_pages + malformed_pages, "fetched_pages"
            ),
            listings,
        )
    ).cache()
    assert collect_sorted_rows(
        selectors.filter("should_replace").select("fetch_date", "field_name", "n_right")
    ) == [(make_date(31), "price_chf", 6)]
    assert apply_learned_selectors(LAYOUT_B, selectors, make_date(30)) == LAYOUT_B
    checks = extract_price_checks(
        create_df(original_pages + redesigned_pages, "fetched_pages"),
        apply_learned_selectors(LAYOUT_B, selectors, make_date(31)),
    )
    assert_same_rows(checks.select("price_chf", "url"), [*urls.items()] * 2)


def test_archive_round_trips_with_late_and_duplicate_pages(spark, tmp_path, target):
    pages = generate_edge_case_tables()["fetched_pages"]
    for batch in (pages[:200], pages[150:]):
        store = archive_pages(create_df(batch, "fetched_pages"), target)
    expected_sql = f"SELECT DISTINCT v.*, html FROM ({load_query('archive_page_versions')}) v JOIN fetched_pages USING (seq)"
    versions = store.read("page_versions").select(*VERSION_COLUMNS, "html")
    data_dir = write_tables(tmp_path, fetched_pages=pages)
    assert_matches_sql(versions, data_dir, expected_sql)
    assert_matches_sql(
        read_archived_pages(store),
        data_dir,
        "SELECT DISTINCT * FROM fetched_pages WHERE html IS NOT NULL",
    )


def test_archive_read_spreads_skewed_page_across_partitions(target):
    pages = [
        make_page(seq, "price", make_ad_url(seq % 2 * seq), f"<p>{seq % 2 * seq}")
        for seq in range(2000)
    ]
    store = archive_pages(create_df(pages, "fetched_pages"), target)
    with settings(
        {"spark.sql.shuffle.partitions": 8, "spark.sql.adaptive.enabled": False}
    ):
        restored = (
            read_archived_pages(store)
            .selectExpr("spark_partition_id() AS task", "seq", "html")
            .collect()
        )
    assert sorted(row[1:] for row in restored) == [
        (page["seq"], page["html"]) for page in pages
    ]
    assert (
        max(
            sum(row.task == partition_id for row in restored)
            for partition_id in range(8)
        )
        < 500
    )


def test_merge_rekeys_moved_ad_history_and_ignores_withdrawn_ads(
    spark, tmp_path, target
):
    redirects = {
        1: make_ad_url(10),
        10: make_ad_url(11),
        2: SEARCH_URL,
        3: SEARCH_URL,
        4: make_ad_url(5),
        6: make_ad_url(60),
        60: make_ad_url(6),
    }
    data_dir = write_tables(
        tmp_path,
        fetched_pages=[
            make_page(ad_id, "price", new_url, None, request_url=make_ad_url(ad_id))
            for ad_id, new_url in redirects.items()
        ],
        listings=[make_listing(ad_id, make_ad_url(ad_id)) for ad_id in range(1, 7)],
        prices=[
            (ad_id, make_ad_url(ad_id), make_date(1), 1800) for ad_id in range(1, 7)
        ],
    )
    assert [
        collect_sorted_rows(merge_moved_ads(spark, data_dir, target)) for _ in range(2)
    ] == [[(make_ad_url(1), make_ad_url(11))], []]
    expected = [
        (1, make_ad_url(11)),
        *((ad_id, make_ad_url(ad_id)) for ad_id in range(2, 7)),
    ]
    for table in ("listings", "prices"):
        assert_same_rows(
            Store(spark, target).read(table).select("seq", "url"), expected
        )


def test_merge_ignores_single_withdrawal_and_preserves_portal_b_query_strings(
    spark, tmp_path, target
):
    moves = [
        (make_ad_url(3, "b"), make_ad_url("4?s=1", "b")),
        (make_ad_url("6?s=1", "b"), make_ad_url(7, "b")),
    ]
    redirects = [(make_ad_url(5), f"{SEARCH_URL}/zh?from=/ad/5"), *moves]
    data_dir = write_tables(
        tmp_path,
        fetched_pages=[
            make_page(seq, "price", new_url, None, request_url=old_url)
            for seq, (old_url, new_url) in enumerate(redirects)
        ],
        listings=[
            make_listing(seq, old_url) for seq, (old_url, _) in enumerate(redirects)
        ],
    )
    assert collect_sorted_rows(merge_moved_ads(spark, data_dir, target)) == moves
    stored_listings = Store(spark, target).read("listings").select("seq", "url")
    assert collect_sorted_rows(stored_listings) == [
        (0, make_ad_url(5)),
        (1, make_ad_url("4?s=1", "b")),
        (2, make_ad_url(7, "b")),
    ]


def test_pagination_follows_a_long_chain_with_a_fork_and_a_cycle(spark, tmp_path):
    make_page_url = "https://b.example/list?ep={}".format
    links = [*((page_no, page_no + 1) for page_no in range(400)), (100, 150), (399, 7)]
    pages = [
        make_page(
            seq,
            "results" if source else "start",
            make_page_url(source),
            make_results_html_b(next_page=make_page_url(destination)),
        )
        for seq, (source, destination) in enumerate(links)
    ]
    expected = [
        (1, make_page_url(0), make_page_url(n), n if n < 150 else n - 49, n < 400)
        for n in range(401)
    ]
    assert_same_rows(
        follow_pagination(spark, write_tables(tmp_path, fetched_pages=pages)), expected
    )


def test_late_arriving_page_is_recorded_as_skipped_once(target):
    pages = [
        make_page(1, "ad", URL, ad_html_a()),
        make_page(2, "ad", make_ad_url(2), ad_html_a()),
    ]
    for batch in (pages[:1], pages, pages):
        store = replay_days(
            create_df(batch, "fetched_pages"),
            create_df([], "listings"),
            create_df([], "prices"),
            target,
        )
    assert collect_sorted_rows(store.read("skipped_pages")) == [
        (2, make_ad_url(2), "late")
    ]
    assert (store.version, store.read("listings").count()) == (2, 1)


def test_new_fetch_rewrites_only_the_version_it_extends(spark, target):
    pages = [
        make_page(seq, "ad", URL, html, on=seq) for seq, html in enumerate("abb", 1)
    ]
    for batch in (pages[:2], pages):
        store = archive_pages(create_df(batch, "fetched_pages"), target)
    rewritten_versions = spark.read.parquet(store.folders("page_versions")[-1])
    assert collect_sorted_rows(
        rewritten_versions.select("version_no", "n_fetches", "html")
    ) == [(2, 2, "b")]
