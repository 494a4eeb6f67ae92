"""Parse price checks from pages or the raw log into (seq, url, date, price_text, price_chf, reject_reason) rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.parsing import lenient_int
from gleanery.functions.text import blank_to_null, trim_currency
from gleanery.functions.urls import strip_query
from gleanery.operators.selectors import with_fields
from gleanery.operators.stages import Stage, apply_stages, make_validation_stage
from gleanery.operators.tables import prevent_filter_pushdown
from gleanery.plans.ads.stored import (
    HORIZON_DAYS,
    RUN_DATE,
    is_active_ad,
    get_last_seen_dates,
)
from gleanery.plans.crawl.layouts import LAYOUT_A, Layout
from gleanery.plans.crawl.skipping import record_skipped_pages, read_documents
from gleanery.sources.database import Database
from gleanery.sources.store import Replace, Store
from gleanery.sources.tables import read_pages, read_table

# Parse the trimmed ``price_text``, then validate the result. Gaps in the numbering leave room for custom stages.
CHECK_STAGES: Mapping[int, Stage] = {
    20: lambda checks: checks.withColumn(
        "price_chf", prevent_filter_pushdown(lenient_int(checks["price_text"]))
    ),
    30: make_validation_stage(bad_price="price_chf IS NOT NULL"),
}


def extract_price_checks(
    pages: DataFrame,
    layout: Layout = LAYOUT_A,
    stages: Mapping[int, Stage] = CHECK_STAGES,
) -> DataFrame:
    """Extract one check per ``price`` fetch using the given layout, keeping the original ``request_url``."""
    fetches = pages.filter("kind = 'price'").selectExpr(
        "seq", "request_url", "url", "date(fetched_at) AS date", "html"
    )
    raw_checks = with_fields(
        read_documents(fetches), {"price_text": layout.fields["price_chf"]}
    ).drop("document")
    return apply_check_stages(raw_checks.distinct(), layout, stages)


def apply_check_stages(
    raw_checks: DataFrame, layout: Layout, stages: Mapping[int, Stage] = CHECK_STAGES
) -> DataFrame:
    """Normalize ``url`` to the ad key and apply the stages. The input must have a ``price_text`` column."""
    return apply_stages(
        raw_checks.withColumn("url", layout.ad_key(raw_checks["url"])), stages
    )


def parse_logged_checks(
    raw_prices: DataFrame, stages: Mapping[int, Stage] = CHECK_STAGES
) -> DataFrame:
    """Parse the raw log and normalize its URLs, keeping every row. ``price_chf`` is null for non-integer text."""
    price_text = blank_to_null(trim_currency(raw_prices["price_chf"]))
    raw_checks = raw_prices.withColumns(
        {"url": strip_query(raw_prices["url"]), "price_text": price_text}
    )
    return apply_stages(raw_checks, stages)


def select_valid_prices(checks: DataFrame) -> DataFrame:
    """Return the checks with a non-null price, projected to the ``prices`` schema."""
    return checks.filter("price_chf IS NOT NULL").select(
        "seq", "url", "date", "price_chf"
    )


def build_price_requests(
    listings: DataFrame, run_date: date = RUN_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one price request for each URL that is active on the run date."""
    active_urls = get_last_seen_dates(
        listings.filter(is_active_ad(run_date, horizon_days))
    )
    return active_urls.selectExpr(
        "url AS request_url", "'price' AS kind", "date_last_seen"
    )


def extract_check_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract the rent from each price-check page using portal A's layout. Most portal B pages yield no price."""
    checks = record_skipped_pages(
        extract_price_checks(read_pages(spark, data_dir)), target
    )
    return checks.drop("request_url", "skipped", "reject_reason")


def price_check_worklist(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    horizon_days: int = HORIZON_DAYS,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Write recently seen ads to the ``price_requests`` table for the next price check to fetch.

    If ``jdbc_url`` is set, ads are read from that database with the recency filter pushed down.
    """
    ads = (
        Database(spark, jdbc_url).read("listings", "seq")
        if jdbc_url
        else read_table(spark, data_dir, "listings")
    )
    requests = build_price_requests(ads, run_date, horizon_days)
    return (
        Store(spark, target)
        .commit({"price_requests": Replace(requests)})
        .read("price_requests")
    )
