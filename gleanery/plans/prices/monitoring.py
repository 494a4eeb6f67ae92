"""Reports on price check coverage of active ads and the distribution of checks across URLs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, hll_sketch_agg, lit, xxhash64

from gleanery.functions.urls import strip_query
from gleanery.operators.sketches import find_frequent_values
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.stored import (
    AD_URL_PREFIXES,
    HORIZON_DAYS,
    RUN_DATE,
    get_last_seen_dates,
    get_portal_from_url,
)
from gleanery.plans.prices.checks import parse_logged_checks
from gleanery.sources.store import Replace, Store
from gleanery.sources.tables import read_table

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_check_coverage(
    listings: DataFrame,
    raw_prices: DataFrame,
    run_date: date = RUN_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count the ads that were due, were checked and returned a price, per portal and day with checks."""
    active_urls = get_last_seen_dates(
        listings.filter(f"date_last_seen > date_sub(DATE '{run_date}', {horizon_days})")
    )
    due_urls = active_urls.groupBy(
        strip_query(active_urls["url"]).alias("url"),
        get_portal_from_url(active_urls["url"]).alias("portal"),
        expr(f"date_add(date_last_seen, {horizon_days - 1}) AS last_day"),
    ).agg(expr("count(*) AS n_urls"))
    recent_checks = raw_prices.filter(f"date >= DATE '{run_date}'")
    checked_urls = (
        parse_logged_checks(recent_checks)
        .groupBy("url", "date")
        .agg(expr("count(price_chf) > 0 AS is_priced"))
    )
    portals = explode(lit([*AD_URL_PREFIXES, "other"])).alias("portal")
    events = union_sources(
        recent_checks.select("date")
        .distinct()
        .select("date", portals, expr("true AS has_checks")),
        due_urls.selectExpr("portal", "last_day AS date", "n_urls AS n_ending"),
        checked_urls.join(due_urls, "url")
        .filter("date <= last_day")
        .selectExpr(
            "portal",
            "date",
            "n_urls AS n_checked",
            "IF(is_priced, n_urls, 0) AS n_priced",
        ),
    )
    daily_counts = events.groupBy("portal", "date").agg(
        expr("bool_or(has_checks) AS has_checks"),
        *(
            expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
            for count_col in ("n_ending", "n_checked", "n_priced")
        ),
    )
    # An ad is due through its last due date, so a reverse cumulative sum gives the number due each day.
    coverage = daily_counts.selectExpr(
        "*", "sum(n_ending) OVER (PARTITION BY portal ORDER BY date DESC) AS n_due"
    )
    return coverage.filter("has_checks AND n_due > 0").select(
        "date", "portal", "n_due", "n_checked", "n_priced"
    )


def build_daily_url_sketches(raw_prices: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of the checked URLs per date."""
    sketch = hll_sketch_agg(xxhash64(strip_query(raw_prices["url"])), _SKETCH_PRECISION)
    return raw_prices.groupBy("date").agg(sketch.alias("sketch"))


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct URL counts from `build_daily_url_sketches` output."""
    # Unpartitioned windows are safe here because there is only one row per day.
    window_estimate_sql = "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY unix_date(date) RANGE {} PRECEDING))"
    return sketches.selectExpr(
        "date",
        "hll_sketch_estimate(sketch) AS urls_day",
        f"{window_estimate_sql.format(6)} AS urls_7d",
        f"{window_estimate_sql.format('UNBOUNDED')} AS urls_total",
    )


def price_check_coverage(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Report how many due ads were checked and how many returned a price, from the run date onward."""
    listings, raw_prices = (
        read_table(spark, data_dir, table) for table in ("listings", "raw_prices")
    )
    return compute_check_coverage(listings, raw_prices, run_date, horizon_days)


def approx_distinct_ads_checked(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge daily sketches into the ``url_sketches`` table and estimate the number of distinct URLs checked."""
    store = Store(spark, target)
    sketches = build_daily_url_sketches(read_table(spark, data_dir, "raw_prices"))
    if "url_sketches" in store:
        all_sketches = sketches.unionByName(store.read("url_sketches"))
        sketches = all_sketches.groupBy("date").agg(
            expr("hll_union_agg(sketch) AS sketch")
        )
    return estimate_distinct_urls(
        store.commit({"url_sketches": Replace(sketches)}).read("url_sketches")
    )


def approx_hot_urls(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequently checked URLs, usually the redirect targets of withdrawn ads."""
    checks = read_table(spark, data_dir, "raw_prices")
    return find_frequent_values(
        checks.select(strip_query(checks["url"]).alias("url")), "url", share
    )
