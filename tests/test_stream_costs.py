"""The cost of a micro-batch scales with its own size, not with the amount of stored data."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gleanery.operators.sketches import build_runtime_filter
from gleanery.plans.prices.latest import (
    BatchProfile,
    batch_changes,
    prune_to_checked_urls,
)
from gleanery.sources.store import Append, Store, Upsert
from gleanery.sql import load_query
from gleanery.streaming.ads import join_batch_with_stored, stream_ingest_listings
from gleanery.streaming.prices import stream_price_changes
from tests.samples import (
    make_ad_url,
    generate_edge_case_tables,
    make_date,
    make_listing,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_query_metrics,
    collect_sorted_rows,
    settings,
    stopping,
    write_tables,
)

URL_EXPR_TEMPLATE = f"concat('{make_ad_url('')}', id % {{}}) AS url"


def checks(*rows):
    return create_df(
        [
            (seq, make_ad_url(ad_id), make_date(seq), price)
            for seq, ad_id, price in rows
        ],
        "raw_prices",
    )


def generate_price_history(spark, n_urls: int, rows_per_url: int):
    df = spark.range(n_urls * rows_per_url)
    price_expr = f"id DIV {n_urls} AS price_chf"
    return df.selectExpr(
        "-id AS seq",
        URL_EXPR_TEMPLATE.format(n_urls),
        "DATE '2023-01-01' AS date",
        price_expr,
    )


def corrupt_files(*folders: str) -> None:
    """Corrupt the test's Parquet files in ``folders`` so that any batch that reads them fails."""
    files = [file for folder in folders for file in Path(folder).glob("*.parquet")]
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_runtime_filter_keeps_all_keys_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        URL_EXPR_TEMPLATE.format(200_000), "id < 10000 AS is_key"
    )
    match_counts = dict(
        df.filter(build_runtime_filter(df.filter("is_key"), "url", 10_000))
        .groupBy("is_key")
        .count()
        .collect()
    )
    assert match_counts[True] == 10_000 and match_counts[False] < 2_000


def test_price_check_batch_skips_history_and_prunes_latest_prices(spark, target):
    store = Store(spark, target, {"prices": generate_price_history(spark, 300_000, 3)})
    store.commit(batch_changes(checks((1, 7, "1900")), store))
    corrupt_files(*store.folders("prices"))
    batch_df = checks((2, 7, "1900"), (3, 7, "2000"), (4, 8, "0"), (5, 8, "1"))
    store.commit(batch_changes(batch_df, store))
    assert collect_sorted_rows(
        store.read("price_changes").select("seq", "previous_price_chf")
    ) == [(1, 0), (3, 1900), (5, 0)]
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        metrics = collect_query_metrics(
            prune_to_checked_urls(
                store.read("latest_prices"), batch_df, BatchProfile.of(batch_df)
            )
        )
    # Each of the two buckets may span two Parquet pages of 20,000 rows.
    assert metrics["scanned"] < 81_000 and metrics["shuffled"] < 10


def test_batch_skips_history_after_crawl_append_or_compaction(spark, target):
    store = Store(
        spark, target, {"prices": generate_price_history(spark, 4, 2)}, max_folders=3
    )
    store.commit(batch_changes(checks((5, 1, "100")), store))
    corrupt_files(store.folders("prices")[0])
    late_row = (4, make_ad_url(1), make_date(4), 40)
    newer_row = (6, make_ad_url(2), make_date(6), 60)
    unknown_url_row = (7, make_ad_url(9), make_date(7), 70)
    store.commit(
        {"prices": Append(create_df([late_row, newer_row, unknown_url_row], "prices"))}
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        store.commit(batch_changes(checks((8, 1, "800"), (9, 9, "900")), store))
    store.commit(batch_changes(checks((10, 2, "1"), (11, 9, "1"), (12, 3, "1")), store))
    price_changes_df = store.read("price_changes").select("seq", "previous_price_chf")
    assert_same_rows(
        price_changes_df, [(5, 0), (8, 100), (9, 70), (10, 60), (11, 900), (12, 0)]
    )


def test_latest_prices_reflect_updated_and_deleted_rows(spark, target):
    def commit_and_get_previous_price(upsert: Upsert) -> int:
        changes = batch_changes(checks((9, 1, "900")), store.commit({"prices": upsert}))
        return changes["price_changes"].rows.first().previous_price_chf

    price_df = create_df([(5, make_ad_url(1), make_date(5), 555)], "prices")
    key_columns = ["url", "seq"]
    store = Store(spark, target).commit(
        {"prices": Upsert(generate_price_history(spark, 2, 2), key_columns)}
    )
    store.commit(batch_changes(checks((5, 1, "100")), store))
    assert commit_and_get_previous_price(Upsert(price_df, key_columns)) == 555
    assert (
        commit_and_get_previous_price(
            Upsert(price_df.limit(0), key_columns, withdrawn=price_df)
        )
        == 0
    )


def test_page_batch_shuffles_only_matching_listings(spark, target):
    template_df = create_df([make_listing(0, make_ad_url(0))], "listings")
    stored_df = template_df.drop("seq", "url").selectExpr(
        "*", "explode(sequence(0L, 99999L)) AS id"
    )
    store = Store(
        spark,
        target,
        {
            "listings": stored_df.selectExpr(
                "*", "id AS seq", URL_EXPR_TEMPLATE.format(100_000)
            ).drop("id")
        },
    )
    store.commit(
        {
            "listings": Upsert(
                store.read("listings").filter("seq % 2 = 0"), ["url", "seq"]
            )
        }
    )
    seen_urls_df = create_df(
        [(make_ad_url(ad_id), make_date(30)) for ad_id in range(50)],
        "url STRING, date DATE",
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join_batch_with_stored(template_df.limit(0), seen_urls_df, store)
        assert collect_query_metrics(joined_df)["shuffled"] < 400
    assert joined_df.filter("stored IS NOT NULL").count() == 50


def test_in_place_feed_streams_and_resumes_without_copying_pages(
    spark, tmp_path, target
):
    tables = generate_edge_case_tables(3)
    folder = write_tables(tmp_path / "whole", **tables)
    pages = tables["fetched_pages"]
    for table in ("listings", "prices"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{folder}/{table}.parquet")

    def write_portal_partition(portal: str, n_files: int) -> None:
        portal_df = create_df(
            [row for row in pages if row["portal"] == portal], "fetched_pages"
        )
        portal_df.repartition(n_files).write.parquet(
            f"{tmp_path}/fetched_pages.parquet", "append", "portal"
        )

    def run_stream():
        return stream_ingest_listings(
            spark, str(tmp_path), target, feed="in_place", batch_bytes=1
        )

    write_portal_partition("a", 2)
    with stopping(target, after_commit=True), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        run_stream()
    write_portal_partition("b", 1)
    for _ in range(2):
        assert_matches_sql(run_stream(), folder, load_query("stream_ingest_listings"))
        assert Store(spark, target).version == 3
    assert not os.path.exists(f"{target}/_feeds")
    with pytest.raises(ValueError, match="another feed"):
        stream_ingest_listings(spark, str(tmp_path), target)
