"""Replay a backlog of pages as if the crawls, followed by the price check, had run each day.

Days do not have to be processed sequentially. A check's outcome depends only on when its ad was inserted,
the days on which the ad was linked, and the previous price. Any number of days can therefore be processed
in a single pass and a single commit, with the same result as daily runs.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.operators.keyed import skew_join
from gleanery.operators.sketches import apply_runtime_filter
from gleanery.operators.stages import Stage, make_optional_columns_stage
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.ingest import listing_changes, new_listings, opening_prices
from gleanery.plans.ads.stored import HORIZON_DAYS
from gleanery.plans.ads.validation import ITEM_STAGES, validate_items, rejected_items
from gleanery.plans.crawl.harvest import Harvest, harvest
from gleanery.plans.crawl.layouts import LAYOUTS, Layout
from gleanery.plans.prices.checks import CHECK_STAGES
from gleanery.plans.prices.tracking import (
    busiest_urls,
    compare_checks,
    rejected_checks,
    screen_checks,
)
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Append, Change, Store, Upsert
from gleanery.sources.tables import column_names, read_table, spread


def replay_days(
    pages: DataFrame,
    listings: DataFrame,
    prices: DataFrame,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_commit: int = 31,
    layouts: Sequence[Layout] = LAYOUTS,
    stages: Mapping[int, Stage] = ITEM_STAGES,
    check_stages: Mapping[int, Stage] = CHECK_STAGES,
) -> Store:
    """Apply the pages in a date range (all pages by default) to the stored tables.

    Each commit records its last day, and later calls resume after it. Pages that arrive after their day has been
    committed are written to ``skipped_pages`` as ``late`` and can be reprocessed with `ingest_pages` or
    `track_pages`. Rows appended to ``prices`` have an ``origin`` that distinguishes opening prices from checks.
    """
    store = Store(pages.sparkSession, target, {"listings": listings, "prices": prices})
    if watermark := store.progress.get("last_finished_day"):
        watermark = date.fromisoformat(watermark)
        _record_late_pages(
            _filter_date_range(pages, first_day, min(last_day or watermark, watermark)),
            store,
        )
        first_day = max(first_day or date.min, watermark + timedelta(days=1))
    days = (
        _filter_date_range(pages, first_day, last_day)
        .selectExpr("sort_array(collect_set(date(fetched_at)))")
        .first()[0]
    )
    for start in range(0, len(days), days_per_commit):
        batch_days = days[start : start + days_per_commit]
        batch_pages = _filter_date_range(pages, batch_days[0], batch_days[-1])
        changes = _compute_changes_for_days(
            harvest(spread(batch_pages), layouts, check_stages=check_stages),
            store,
            stages,
        )
        changes["replayed_fetches"] = Append(batch_pages.select("seq"))
        store.commit(changes, {"last_finished_day": batch_days[-1].isoformat()})
    return store


def _record_late_pages(pages: DataFrame, store: Store) -> None:
    unprocessed = pages.select("seq", "url").join(
        store.read("replayed_fetches", or_empty="seq BIGINT"), "seq", "left_anti"
    )
    if not (late_pages := checkpoint(unprocessed.distinct())).isEmpty():
        skipped_upsert = Upsert(late_pages.selectExpr("*", "'late' AS reason"), ["seq"])
        store.commit(
            {
                "skipped_pages": skipped_upsert,
                "replayed_fetches": Append(late_pages.select("seq")),
            }
        )


def _filter_date_range(
    pages: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    if first_day:
        pages = pages.filter(f"fetched_at >= TIMESTAMP_NTZ '{first_day}'")
    if last_day:
        pages = pages.filter(
            f"fetched_at < TIMESTAMP_NTZ '{last_day}' + INTERVAL 1 DAY"
        )
    return pages


def _compute_changes_for_days(
    extracted: Harvest, store: Store, stages: Mapping[int, Stage]
) -> dict[str, Change]:
    listings = store.read("listings")
    validated_items = validate_items(extracted.items, stages)
    seen = checkpoint(extracted.seen.distinct())
    inserted = checkpoint(
        new_listings(validated_items, listings, order=("date_scraped", "portal", "seq"))
    )
    opening_rows = opening_prices(inserted)

    # The stored tables contain all historical ads, but this batch only affects those that were checked or linked.
    checked_urls = checkpoint(
        extracted.checks.selectExpr(
            "explode(array(request_url, url)) AS url"
        ).distinct()
    )
    linked_listings = apply_runtime_filter(
        listings, seen, "url", seen.selectExpr("approx_count_distinct(url)").first()[0]
    )

    checks = _with_active_flag(extracted.checks, checked_urls, listings, inserted, seen)
    enriched_checks = _with_stored_price(
        checks,
        checked_urls,
        store.read("prices"),
        opening_rows,
        busiest_urls(extracted.checks),
    )
    validated_checks = screen_checks(enriched_checks, "is_active")
    price_changes = compare_checks(validated_checks).selectExpr(
        *column_names("prices"), "'check' AS origin"
    )
    return {
        "listings": listing_changes(linked_listings, inserted, seen),
        "prices": Append(
            price_changes.unionByName(
                opening_rows.selectExpr("*", "'opening' AS origin")
            )
        ),
        "rejected_items": rejected_items(validated_items),
        "rejected_checks": rejected_checks(validated_checks),
        "skipped_pages": extracted.skipped,
    }


def _aggregate_by_url(rows: DataFrame, urls: DataFrame, *agg_exprs: str) -> DataFrame:
    """Compute SQL aggregates for each of the distinct ``urls``, prefiltering ``rows`` to reduce the shuffle."""
    return (
        apply_runtime_filter(rows, urls, "url")
        .groupBy("url")
        .agg(*map(expr, agg_exprs))
        .join(urls, "url", "left_semi")
    )


def _with_active_flag(
    checks: DataFrame,
    checked_urls: DataFrame,
    listings: DataFrame,
    inserted: DataFrame,
    seen: DataFrame,
) -> DataFrame:
    """Add ``is_active``: whether, as of the check date, the requested ad was stored and seen within the horizon."""
    events = union_sources(
        listings.select("url", "date_last_seen"),
        inserted.selectExpr(
            "url", "date_scraped AS inserted_on", "date_scraped AS date"
        ),
        seen,
    )
    # The size of `days_seen` is bounded by the number of days per commit.
    ad_activity = _aggregate_by_url(
        events,
        checked_urls,
        "max(date_last_seen) AS date_last_seen",
        "min(inserted_on) AS inserted_on",
        "collect_set(date) AS days_seen",
    ).withColumnRenamed("url", "request_url")
    is_stored = "date_last_seen IS NOT NULL OR inserted_on <= date"
    last_seen_as_of_check = (
        "greatest(date_last_seen, array_max(filter(days_seen, day -> day <= date)))"
    )
    is_active = f"({is_stored}) AND {last_seen_as_of_check} > date_sub(date, {HORIZON_DAYS}) AS is_active"
    return skew_join(checks, ad_activity, ["request_url"]).selectExpr(
        *checks.columns, is_active
    )


def _with_stored_price(
    checks: DataFrame,
    checked_urls: DataFrame,
    prices: DataFrame,
    opening_rows: DataFrame,
    hot: Sequence[int],
) -> DataFrame:
    """Add ``stored``: the URL's latest history row, counting a new ad's opening price from its date onward."""
    price_struct = "struct(date, seq, price_chf)"
    all_prices = union_sources(
        prices.selectExpr("url", f"{price_struct} AS stored"),
        opening_rows.selectExpr("url", f"{price_struct} AS opening"),
    )
    latest_prices = _aggregate_by_url(
        all_prices, checked_urls, "max(stored) AS stored", "max(opening) AS opening"
    )
    joined = skew_join(checks, latest_prices, ["url"], hot=hot)
    return joined.withColumn(
        "stored", expr("greatest(stored, IF(opening.date <= date, opening, NULL))")
    )


def replay_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Replay both crawls and the price check over a date range, and return the history with each row's origin."""
    pages, listings, prices = (
        read_table(spark, data_dir, table)
        for table in ("fetched_pages", "listings", "prices")
    )
    history = replay_days(pages, listings, prices, target, first_day, last_day).read(
        "prices"
    )
    return make_optional_columns_stage("origin")(history).fillna({"origin": "stored"})
