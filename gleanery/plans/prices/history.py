"""Price history: each ad's initial rent and subsequent changes, ordered by date and fetch sequence number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from gleanery.operators.keyed import first_per_key
from gleanery.operators.sequences import (
    SequenceSpec,
    get_change_points,
    build_slice_id_sql,
)
from gleanery.plans.ads.stored import get_last_seen_dates, stored_ads
from gleanery.plans.prices.checks import parse_logged_checks, select_valid_prices
from gleanery.sources.tables import read_table


def build_price_sequence_spec(
    df: DataFrame, seq_bounds: Sequence[int] | None = None
) -> SequenceSpec:
    """Build the per-URL price ordering. ``df`` supplies the ``seq`` range used to split skewed days into slices."""
    return SequenceSpec(
        "url",
        ("date", "seq"),
        f"struct(date, {build_slice_id_sql(df, 'seq', seq_bounds)})",
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price row for each URL."""
    return first_per_key(prices, ["url"], [desc("date"), desc("seq")])


def build_price_history(raw_prices: DataFrame) -> DataFrame:
    """Derive the price history from the raw check log. Unparseable checks do not break a run of equal prices."""
    return get_change_points(
        select_valid_prices(parse_logged_checks(raw_prices)).distinct(),
        build_price_sequence_spec(raw_prices),
        "price_chf",
    )


def with_current_rent(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each ad with ``first_price_chf``, ``current_price_chf`` (valid from ``price_date``) and ``n_prices``."""
    history_stats = prices.groupBy("url").agg(
        expr("max(struct(date, seq, price_chf)).price_chf AS current_price_chf"),
        expr("max(date) AS price_date"),
        expr("count(*) AS n_prices"),
    )
    ads = stored_ads(listings).withColumnRenamed("price_chf", "first_price_chf")
    return ads.join(history_stats, "url", "left").fillna({"n_prices": 0})


def build_validity_periods(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping rent periods per URL. The final period extends to the ad's last-seen date."""
    # After reducing to one row per day, a plain window can handle even the hottest URL.
    daily_prices = prices.groupBy("url", "date").agg(
        expr("max_by(price_chf, seq) AS price_chf")
    )
    window_sql = "(PARTITION BY url ORDER BY date)"
    period_starts = (
        daily_prices.selectExpr("*", f"lag(price_chf) OVER {window_sql} AS before")
        .filter("before IS DISTINCT FROM price_chf")
        .selectExpr(
            "url",
            "date AS valid_from",
            "price_chf",
            f"lead(date) OVER {window_sql} AS next_from",
        )
    )
    final_period_end = "IF(date_last_seen < valid_from, valid_from, date_last_seen)"
    return (
        period_starts.join(get_last_seen_dates(listings), "url", "left")
        .selectExpr(
            "*", f"coalesce(date_sub(next_from, 1), {final_period_end}) AS valid_to"
        )
        .selectExpr(
            "url",
            "valid_from",
            "valid_to",
            "price_chf",
            "datediff(valid_to, valid_from) + 1 AS n_days",
            "next_from IS NULL AS is_last",
        )
    )


def rebuild_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every ad's price history using only the raw check log."""
    return build_price_history(read_table(spark, data_dir, "raw_prices"))


def current_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad's current and initial rent. The listings table only stores the initial rent."""
    ads = with_current_rent(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "prices")
    )
    change_sql = "try_subtract(current_price_chf, first_price_chf) AS change_chf"
    return ads.selectExpr(
        "url",
        "canton",
        "first_price_chf",
        "current_price_chf",
        "price_date",
        change_sql,
        "n_prices",
    )


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the price history into validity periods with a start and end date for each rent."""
    return build_validity_periods(
        read_table(spark, data_dir, "prices"), read_table(spark, data_dir, "listings")
    )
