"""Incrementally update the listings table and data quality metrics as pages and items arrive."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, window
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.keyed import with_membership_flag
from gleanery.operators.sketches import apply_runtime_filter
from gleanery.operators.stages import Stage, filter_accepted
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.ingest import ROW_KEY, opening_prices, starting_tables
from gleanery.plans.ads.validation import (
    ITEM_STAGES,
    VALIDATION_RULES,
    validate_items,
    rejected_items,
)
from gleanery.plans.crawl.harvest import harvest
from gleanery.plans.crawl.layouts import LAYOUTS, Layout, filter_pages
from gleanery.plans.crawl.result_pages import RESULT_KINDS
from gleanery.plans.prices.checks import CHECK_STAGES
from gleanery.plans.prices.tracking import track_pages
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Change, Store, Upsert
from gleanery.sources.tables import column_names, read_pages, read_table
from gleanery.streaming.backfill import BATCH_BYTES, backfill
from gleanery.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    commit_batches,
    deduplicate_stream,
    upsert_batches,
)

_IS_CRAWL_PAGE = "kind != 'price'"
_STREAMED_SCHEMA = "url STRING, date_linked DATE, is_inserted BOOLEAN"
_QUALITY_COUNTS = {
    "n_items": "count(*)",
    "n_accepted": "count_if(reject_reason IS NULL)",
    **{
        f"n_{reason}": f"count_if(reject_reason = '{reason}')"
        for reason in VALIDATION_RULES
    },
}
_QUALITY_SCHEMA = (
    f"window_start DATE, {' BIGINT, '.join(_QUALITY_COUNTS)} BIGINT, reject_rate DOUBLE"
)


def start_ingest(
    pages: DataFrame,
    target: str,
    listings: DataFrame,
    prices: DataFrame | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    stages: Mapping[int, Stage] = ITEM_STAGES,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that maintains the same tables as `ingest_pages`, seeded with ``listings`` and ``prices``.

    Arrival order does not matter: a late item with a lower ``seq`` replaces an ad that the stream inserted, along with
    its initial price, and a link may arrive before its ad. To support this, ``streamed_urls`` tracks each URL's latest
    link date and whether the stream inserted it. Spark's state store is not used.
    """

    def build_changes(batch: DataFrame, store: Store) -> dict[str, Change]:
        crawl = harvest(filter_pages(batch, layouts, "ad", *RESULT_KINDS), layouts)
        validated = validate_items(crawl.items, stages)
        ads = checkpoint(
            join_batch_with_stored(filter_accepted(validated), crawl.seen, store)
        )
        changed = ads.filter("wins OR date_linked > stored.date_last_seen").selectExpr(
            "inline(array(IF(wins, item, stored)))", "date_linked"
        )
        updates = changed.withColumn(
            "date_last_seen", greatest("date_last_seen", "date_linked")
        ).drop("date_linked")
        replaced = ads.filter("wins AND stored IS NOT NULL").select("stored.*")
        url_state = ads.filter("stored IS NULL OR is_inserted")
        return {
            "listings": Upsert(updates, ROW_KEY, replaced),
            "prices": Upsert(
                opening_prices(ads.filter("wins").select("item.*")), ROW_KEY, replaced
            ),
            "streamed_urls": Upsert(
                url_state.select("url", "date_linked", "is_inserted"), ["url"]
            ),
            "rejected_items": rejected_items(validated),
            "skipped_pages": crawl.skipped,
        }

    return commit_batches(
        pages,
        target,
        "ingest",
        build_changes,
        trigger,
        {"listings": listings, "prices": prices},
    )


def join_batch_with_stored(
    items: DataFrame, seen_links: DataFrame, store: Store
) -> DataFrame:
    """Join a batch's first ``item`` and latest link date per URL to the ``stored`` rows.

    ``wins`` flags items that should be inserted or replace the stored row. A runtime filter on the batch's URLs
    prunes the stored tables at scan time, so their other rows are never shuffled.
    """
    row_sql = f"struct({', '.join(column_names('listings'))})"
    events = union_sources(
        items.withColumnRenamed("zip_code", "zip").selectExpr(
            "url", f"{row_sql} AS item"
        ),
        seen_links,
    )
    should_upsert = "(item IS NOT NULL AND (stored IS NULL OR is_inserted AND item.seq < stored.seq)) IS TRUE"
    batch_by_url = checkpoint(
        events.groupBy("url").agg(expr("min(item) AS item"), expr("max(date) AS date"))
    )
    url_state = apply_runtime_filter(
        store.read("streamed_urls", or_empty=_STREAMED_SCHEMA), batch_by_url, "url"
    )
    listings = apply_runtime_filter(store.read("listings"), batch_by_url, "url")
    return (
        batch_by_url.join(url_state, "url", "left")
        .join(listings.selectExpr("url", f"{row_sql} AS stored"), "url", "left")
        .selectExpr(
            "url",
            "item",
            "stored",
            "greatest(date, date_linked) AS date_linked",
            f"{should_upsert} AS wins",
            f"is_inserted IS TRUE OR {should_upsert} AS is_inserted",
        )
    )


def mark_streamed(df: DataFrame, store: Store) -> DataFrame:
    """Add ``is_new``: whether `start_ingest` inserted the ad with the row's URL into this store."""
    inserted_urls = store.read("streamed_urls", or_empty=_STREAMED_SCHEMA).filter(
        "is_inserted"
    )
    return with_membership_flag(df, inserted_urls, ["url"], "is_new").select(
        *df.columns, "is_new"
    )


def start_item_quality(
    items: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``item_quality``: validation outcome counts over a seven-day window that slides by one day."""
    outcomes = deduplicate_stream(
        validate_items(items).select("seq", "date_scraped", "reject_reason"), ["seq"]
    )
    counts = outcomes.groupBy(
        window(expr("CAST(date_scraped AS TIMESTAMP_NTZ)"), "7 days", "1 day")
    ).agg(
        *(expr(f"{count_sql} AS {name}") for name, count_sql in _QUALITY_COUNTS.items())
    )
    metrics = counts.selectExpr(
        "date(window.start) AS window_start",
        *_QUALITY_COUNTS,
        "(n_items - n_accepted) / n_items AS reject_rate",
    )
    return upsert_batches(metrics, target, "item_quality", ["window_start"], trigger)


def stream_ingest_listings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream both portals' pages into the listings table: insert new ads and mark linked ones as seen."""
    listings, prices = starting_tables(spark, data_dir, target)
    start_fn = partial(start_ingest, listings=listings, prices=prices)
    store = backfill(
        spark,
        data_dir,
        ["fetched_pages"],
        "ingest",
        start_fn,
        target,
        feed,
        batch_bytes,
        _IS_CRAWL_PAGE,
    )
    return mark_streamed(
        store.read("listings") if "listings" in store else listings, store
    )


def track_streamed_ads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stages: Mapping[int, Stage] = ITEM_STAGES,
    check_stages: Mapping[int, Stage] = CHECK_STAGES,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the crawl into the stored tables, then run the price check on them, so that new ads are tracked too."""
    listings, prices = (
        read_table(spark, data_dir, table) for table in ("listings", "prices")
    )
    start_fn = partial(start_ingest, listings=listings, prices=prices, stages=stages)
    store = backfill(
        spark,
        data_dir,
        ["fetched_pages"],
        "ingest",
        start_fn,
        target,
        feed,
        batch_bytes,
        _IS_CRAWL_PAGE,
    )
    outcomes = track_pages(
        read_pages(spark, data_dir), listings, prices, store.root, stages=check_stages
    )
    return mark_streamed(outcomes, store)


def stream_item_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the scraped items and count rejections by reason over seven-day sliding windows."""
    store = backfill(
        spark,
        data_dir,
        ["raw_listings"],
        "item_quality",
        start_item_quality,
        target,
        feed,
        batch_bytes,
    )
    return store.read("item_quality", or_empty=_QUALITY_SCHEMA)
