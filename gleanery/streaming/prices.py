"""Track rental prices as price checks arrive."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.urls import strip_query
from gleanery.operators.stages import Stage
from gleanery.plans.ads.stored import HORIZON_DAYS
from gleanery.plans.prices.checks import (
    CHECK_STAGES,
    parse_logged_checks,
    select_valid_prices,
)
from gleanery.plans.prices.latest import batch_changes
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Change, Store, Upsert
from gleanery.sources.tables import SCHEMAS, read_table
from gleanery.streaming.backfill import BATCH_BYTES, backfill
from gleanery.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    commit_batches,
    deduplicate_stream,
    upsert_batches,
)

_CHANGES_SCHEMA = f"{SCHEMAS['prices']}, previous_price_chf BIGINT"
_CURRENT_SCHEMA = """
    url STRING, date DATE, seq BIGINT, price_chf BIGINT, first_date DATE, min_price_chf BIGINT, max_price_chf BIGINT"""
_SPELLS_SCHEMA = "url STRING, first_date DATE, last_date DATE, n_checks BIGINT, n_days BIGINT, days ARRAY<DATE>"


def start_price_changes(
    raw_prices: DataFrame,
    target: str,
    prices: DataFrame,
    stages: Mapping[int, Stage] = CHECK_STAGES,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each price change to ``prices`` and, along with the previous price, to ``price_changes``.

    Batches must arrive in date order and must not split a day. State is kept in the ``latest_prices`` table, from which
    each batch reads only its own URLs. That table stays in sync with the price history, so this stream and batch jobs
    on the same target see each other's rows. Spark's keyed state would instead send all of a hot URL's checks in a
    batch to a single task.
    """
    build_changes = partial(batch_changes, stages=stages)
    return commit_batches(
        raw_prices, target, "price_changes", build_changes, trigger, {"prices": prices}
    )


def start_current_prices(
    raw_prices: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``current_prices``. Its min and max aggregates are unaffected by duplicates and arrival order."""
    price_stats = (
        select_valid_prices(parse_logged_checks(raw_prices))
        .groupBy("url")
        .agg(
            expr("max(struct(date, seq, price_chf)) AS latest"),
            expr("min(date) AS first_date"),
            expr("min(price_chf) AS min_price_chf"),
            expr("max(price_chf) AS max_price_chf"),
        )
    )
    current_prices = price_stats.select(
        "url", "latest.*", "first_date", "min_price_chf", "max_price_chf"
    )
    return upsert_batches(current_prices, target, "current_prices", ["url"], trigger)


def start_check_spells(
    raw_prices: DataFrame,
    target: str,
    gap_days: int = HORIZON_DAYS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``check_spells``. Each batch recomputes its URLs' sessions, so a late check can merge two sessions."""

    def build_changes(batch: DataFrame, store: Store) -> dict[str, Change]:
        daily_counts = checkpoint(
            batch.groupBy("url", "date").agg(expr("count(*) AS n_checks"))
        )
        stored_sessions = store.read("check_spells", or_empty=_SPELLS_SCHEMA).join(
            daily_counts, "url", "left_semi"
        )
        # Sessions can grow or merge but never split, so a session's total count can be assigned to its first day.
        stored_counts = stored_sessions.selectExpr(
            "*", "explode(days) AS date"
        ).selectExpr("url", "date", "IF(date = first_date, n_checks, 0) AS n_checks")
        return {
            "check_spells": Upsert(
                sessionize_checks(stored_counts.unionByName(daily_counts), gap_days),
                ["url"],
            )
        }

    priced_checks = raw_prices.filter("price_chf != ''").select(
        "seq", strip_query(raw_prices["url"]).alias("url"), "date"
    )
    return commit_batches(
        deduplicate_stream(priced_checks, ["seq"]),
        target,
        "check_spells",
        build_changes,
        trigger,
    )


def sessionize_checks(daily_counts: DataFrame, gap_days: int) -> DataFrame:
    """Group daily counts (url, date, n_checks) into sessions separated by gaps of at least ``gap_days``.

    Checks are pre-aggregated by day, so the date range bounds each URL's window partition and ``days`` array.
    """
    window_spec = "(PARTITION BY url ORDER BY date)"
    return (
        daily_counts.selectExpr(
            "*", f"datediff(date, lag(date) OVER {window_spec}) AS pause"
        )
        .selectExpr("*", f"count_if(pause >= {gap_days}) OVER {window_spec} AS spell")
        .groupBy("url", "spell")
        .agg(
            expr("sum(n_checks) AS n_checks"),
            expr("sort_array(collect_set(date)) AS days"),
        )
        .selectExpr(
            "url",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
            "n_checks",
            "bigint(size(days)) AS n_days",
            "days",
        )
    )


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the logged checks in date order and emit each price change once.

    Use the ``in_place`` feed only if each log file contains whole days and the files were written in date order.
    """
    start_fn = partial(
        start_price_changes, prices=read_table(spark, data_dir, "prices")
    )
    store = backfill(
        spark,
        data_dir,
        ["raw_prices"],
        "price_changes",
        start_fn,
        target,
        feed,
        batch_bytes,
    )
    return store.read("price_changes", or_empty=_CHANGES_SCHEMA)


def stream_current_prices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the logged checks into a table of each ad's latest, lowest and highest rent."""
    store = backfill(
        spark,
        data_dir,
        ["raw_prices"],
        "current_prices",
        start_current_prices,
        target,
        feed,
        batch_bytes,
    )
    return store.read("current_prices", or_empty=_CURRENT_SCHEMA)


def stream_check_spells(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the logged checks into sessions during which each ad was online. A week with no price ends a session."""
    store = backfill(
        spark,
        data_dir,
        ["raw_prices"],
        "check_spells",
        start_check_spells,
        target,
        feed,
        batch_bytes,
    )
    return store.read("check_spells", or_empty=_SPELLS_SCHEMA).drop("days")
