"""Streaming results match the batch results despite late rows, duplicates and crashes before or after a commit."""

import os
import random
from functools import partial
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from gleanery.plans.campaign.cleaning import TABLE_COLUMNS
from gleanery.sources.store import Store
from gleanery.sources.tables import SCHEMAS, read_table
from gleanery.sql import load_query
from gleanery.streaming.ads import start_item_quality, stream_item_quality
from gleanery.streaming.campaign import start_deliveries, start_delivery_folder
from gleanery.streaming.prices import (
    start_check_spells,
    start_current_prices,
    stream_current_prices,
)
from gleanery.streaming.requests import (
    start_frontier,
    start_unanswered,
    stream_request_frontier,
)
from gleanery.streaming.runner import read_file_stream
from tests.samples import CSV_HEADER, generate_edge_case_tables, make_csv_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    stopping,
    write_tables,
)

TABLES = generate_edge_case_tables(3)
ALLOWED_REQUESTS_SQL = f"""
    SELECT run_id, request_key, request_id, request_url FROM ({load_query("keyed_requests")})
    WHERE request_id IN (SELECT request_id FROM ({load_query("filter_offsite_requests")}) WHERE allowed)"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("streams"), **TABLES)


def make_out_of_order_batches(table: str) -> list[list]:
    rows = random.Random(7).sample(TABLES[table], len(TABLES[table]))
    return [rows[0::3], rows[1::3] + rows[:9], rows[2::3] + rows[:9]]


@pytest.fixture
def run(spark, tmp_path, target):
    """Run a job on three batches, crashing and restarting it just after the second commit and just before the third."""

    def run_batches(start_query, **batches_by_table) -> Store:
        for batch_id in range(3):
            for table, batches in batches_by_table.items():
                create_df(batches[batch_id], table).coalesce(1).write.parquet(
                    str(tmp_path / table / str(batch_id))
                )
            streams = [
                read_file_stream(spark, str(tmp_path / table), SCHEMAS[table])
                for table in batches_by_table
            ]
            if batch_id > 0:
                with stopping(target, batch_id == 1), pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    start_query(*streams, target).awaitTermination()
            start_query(*streams, target).awaitTermination()
        assert Store(spark, target).version == 3
        return Store(spark, target)

    return run_batches


def test_each_item_is_counted_once_per_window(run, folder):
    store = run(
        start_item_quality, raw_listings=make_out_of_order_batches("raw_listings")
    )
    assert_matches_sql(
        store.read("item_quality"), folder, load_query("stream_item_quality")
    )


def test_late_price_check_does_not_overwrite_newer_check(run, folder):
    store = run(
        start_current_prices, raw_prices=make_out_of_order_batches("raw_prices")
    )
    assert_matches_sql(
        store.read("current_prices"), folder, load_query("stream_current_prices")
    )


def test_late_price_checks_extend_and_merge_sessions(run, folder):
    store = run(start_check_spells, raw_prices=make_out_of_order_batches("raw_prices"))
    assert_matches_sql(
        store.read("check_spells").drop("days"),
        folder,
        load_query("stream_check_spells"),
    )


def test_pages_match_requests_regardless_of_arrival_order(run, folder):
    store = run(
        start_unanswered,
        crawl_requests=make_out_of_order_batches("crawl_requests"),
        fetched_pages=make_out_of_order_batches("fetched_pages"),
    )
    assert_matches_sql(
        store.read("unanswered_requests"),
        folder,
        load_query("stream_unanswered_requests"),
    )
    assert_same_rows(store.read("answers"), store.read("answers").distinct())


def test_frontier_emits_each_url_from_its_earliest_batch(spark, run, folder):
    batches = make_out_of_order_batches("crawl_requests")
    store = run(
        partial(start_frontier, portals=read_table(spark, folder, "portals")),
        crawl_requests=batches,
    )
    first_batch_by_request = {
        row["request_id"]: batch_id
        for batch_id in (2, 1, 0)
        for row in batches[batch_id]
    }
    allowed_rows = connect_duckdb(folder).sql(ALLOWED_REQUESTS_SQL).fetchall()
    frontier_rows = collect_sorted_rows(store.read("frontier"))
    first_batch_by_key = {
        row[:2]: first_batch_by_request[row[2]]
        for row in sorted(allowed_rows, key=lambda row: -first_batch_by_request[row[2]])
    }
    assert set(frontier_rows) <= set(allowed_rows)
    assert sorted(
        (row[:2], first_batch_by_request[row[2]]) for row in frontier_rows
    ) == sorted(first_batch_by_key.items())


def test_frontier_deduplicates_sample_requests_by_key(spark):
    folder = get_data_dir("sf0.01")
    allowed_rows = connect_duckdb(folder).sql(ALLOWED_REQUESTS_SQL).fetchall()
    frontier_rows = collect_sorted_rows(stream_request_frontier(spark, folder))
    assert set(frontier_rows) <= set(allowed_rows)
    assert sorted(row[:2] for row in frontier_rows) == sorted(
        {row[:2] for row in allowed_rows}
    )


def test_duplicate_delivery_is_loaded_once(run, folder):
    batches = [
        [
            line
            for line in TABLES["campaign_lines"]
            if line[0] % 3 == batch_id or line[0] == 0
        ]
        for batch_id in range(3)
    ]
    store = run(start_deliveries, campaign_lines=batches)
    assert_matches_sql(
        store.read("delivery_ledger").drop("reason"),
        folder,
        load_query("stream_campaign_deliveries"),
    )
    for table, columns in TABLE_COLUMNS.items():
        assert_matches_sql(
            store.read(table),
            folder,
            f"SELECT {', '.join(columns)} FROM ({load_query('clean_campaign_files')})",
        )


def test_csv_files_are_loaded_on_arrival(spark, tmp_path, target):
    (landing_dir := tmp_path / "inbox").mkdir()
    for i, line in enumerate(
        [make_csv_line(), make_csv_line(month="May"), make_csv_line(client_id=8)]
    ):
        (landing_dir / f"delivery-{i}.csv").write_text(f"{CSV_HEADER}\n{line}\n")
        # Make each file a month older than the previous one to simulate a move that preserves the modification time.
        os.utime(
            landing_dir / f"delivery-{i}.csv", (0, 1_700_000_000 - i * 30 * 86_400)
        )
        start_delivery_folder(spark, str(landing_dir), target).awaitTermination()
    store = Store(spark, target)
    assert [row[1] for row in collect_sorted_rows(store.read("delivery_ledger"))] == [
        "loaded",
        "refused",
        "loaded",
    ]
    assert collect_sorted_rows(store.read("client").select("client_id")) == [(7,), (8,)]


def test_partitioned_table_is_not_reprocessed_on_rerun(spark, tmp_path, target, folder):
    read_table(spark, folder, "raw_prices").write.partitionBy("date").parquet(
        str(tmp_path / "raw_prices.parquet")
    )
    versions = []
    for _ in range(2):
        assert_matches_sql(
            stream_current_prices(spark, str(tmp_path), target),
            folder,
            load_query("stream_current_prices"),
        )
        versions.append(Store(spark, target).version)
    assert versions[0] == versions[1] >= 3


def test_interrupted_backfill_can_be_rerun(spark, target, folder):
    with stopping(target, after_commit=True), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        stream_item_quality(spark, folder, target)
    assert_matches_sql(
        stream_item_quality(spark, folder, target),
        folder,
        load_query("stream_item_quality"),
    )
