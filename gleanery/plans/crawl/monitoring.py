"""Crawl monitoring reports: ad sightings, pagination coverage, request rates and unusable fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.functions.urls import url_host
from gleanery.operators.keyed import with_membership_flag
from gleanery.operators.sequences import with_previous_row
from gleanery.plans.crawl.archive import build_fetch_sequence_spec
from gleanery.plans.crawl.layouts import LAYOUT_A, LAYOUTS
from gleanery.plans.crawl.result_pages import (
    extract_ad_links,
    build_pagination_requests,
    parse_results,
    with_page_limit_check,
    with_result_columns,
)
from gleanery.plans.crawl.skipping import read_documents
from gleanery.sources.tables import read_pages, read_table

# Minimum crawl delay between two requests to the same host.
FETCH_DELAY_MS = 1000


def summarize_sightings(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Count links, pages and days per portal and link key, and flag ads that are already stored."""
    per_page = (
        extract_ad_links(parse_results(pages))
        .groupBy("portal", "link_key", "date", "seq")
        .count()
    )
    totals = per_page.groupBy("portal", "link_key").agg(
        expr("sum(count) AS n_links"),
        expr("count(*) AS n_pages"),
        expr("count(DISTINCT date) AS n_days"),
        expr("min(date) AS first_seen"),
        expr("max(date) AS last_seen"),
    )
    flagged = with_membership_flag(
        totals, listings.selectExpr("url AS link_key"), ["link_key"], "is_known"
    )
    return flagged.select(
        "portal",
        "link_key",
        "is_known",
        "n_links",
        "n_pages",
        "n_days",
        "first_seen",
        "last_seen",
    )


def compute_pagination_coverage(pages: DataFrame) -> DataFrame:
    """For each paginated start page, count the later pages its run fetched with content and list the missing ones."""
    expected = build_pagination_requests(
        parse_results(pages.filter("kind = 'start'"), [LAYOUT_A])
    )
    flagged = with_membership_flag(
        expected, pages.filter("html != ''"), ["run_id", "request_url"], "is_served"
    )
    return flagged.groupBy("seq", "run_id", "canton").agg(
        expr("count(*) AS n_expected"),
        expr("count_if(is_served) AS n_served"),
        expr("sort_array(collect_list(IF(is_served, NULL, page_no))) AS missing_pages"),
    )


def summarize_fetch_gaps(pages: DataFrame, delay_ms: int = FETCH_DELAY_MS) -> DataFrame:
    """Report the fetch count, number of gaps under ``delay_ms`` and shortest gap between fetches per host and day."""
    fetches = pages.select(
        url_host(pages["request_url"]).alias("host"), "fetched_at", "seq"
    ).distinct()
    lagged = with_previous_row(
        fetches, build_fetch_sequence_spec(pages, "host"), ["fetched_at"]
    )
    gaps = lagged.selectExpr(
        "*", "timestampdiff(MILLISECOND, previous.fetched_at, fetched_at) AS gap_ms"
    )
    return gaps.groupBy("host", expr("date(fetched_at) AS fetch_date")).agg(
        expr("count(*) AS n_fetches"),
        expr(f"count_if(gap_ms < {delay_ms}) AS n_too_soon"),
        expr("min(gap_ms) AS shortest_gap_ms"),
    )


def find_unusable_fetches(pages: DataFrame) -> DataFrame:
    """Return fetches that cannot be fully processed; ``reason`` distinguishes fetch failures from invalid pages."""
    missing_sql = "CASE WHEN html IS NULL THEN 'fetch_failed' WHEN html = '' THEN 'empty_page' END AS missing"
    parsed = with_page_limit_check(
        with_result_columns(read_documents(pages.selectExpr("*", missing_sql)), LAYOUTS)
    )
    reason_sql = "explode(array_compact(array(nvl(missing, skipped.reason)))) AS reason"
    return parsed.selectExpr(
        "seq", "run_id", "portal", "kind", "url", reason_sql
    ).distinct()


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fetches that failed, were empty, could not be parsed or report an implausible page count."""
    return find_unusable_fetches(read_pages(spark, data_dir))


def ad_sighting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag links as known or new, and report when and how often each appeared on result pages."""
    return summarize_sightings(
        read_pages(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the result pages of portal a that a run missed, whose ads would incorrectly appear withdrawn."""
    return compute_pagination_coverage(read_table(spark, data_dir, "fetched_pages"))


def crawl_rate_audit(
    spark: SparkSession, data_dir: str, delay_ms: int = FETCH_DELAY_MS
) -> DataFrame:
    """Audit compliance with the per-host crawl delay across all runs combined."""
    return summarize_fetch_gaps(read_table(spark, data_dir, "fetched_pages"), delay_ms)
