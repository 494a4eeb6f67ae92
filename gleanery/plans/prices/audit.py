"""Audit consistency between listings and the price history, and repair the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.operators.sequences import get_change_points, with_previous_row
from gleanery.plans.ads.ingest import opening_prices
from gleanery.plans.ads.stored import stored_ads
from gleanery.plans.prices.history import build_price_sequence_spec
from gleanery.sources.store import Replace, Store
from gleanery.sources.tables import read_table

# Maps each issue to a SQL expression that counts its occurrences per URL.
_CONSISTENCY_CHECKS = {
    "duplicate_listing": "n_listings - 1",
    "seen_before_scraped": "n_reversed",
    "no_history": "n_prices IS NULL",
    "orphan_history": "IF(n_listings IS NULL, n_prices, 0)",
    "opening_mismatch": "ad.date_scraped != opening.date OR ad.price_chf != opening.price_chf",
    "repeated_price": "n_repeats",
    "ambiguous_day": "n_ambiguous_days",
}


def find_consistency_issues(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per URL and issue, with the number of affected rows or days."""
    listing_stats = listings.groupBy("url").agg(
        expr("count(*) AS n_listings"),
        expr("count_if(date_last_seen < date_scraped) AS n_reversed"),
        expr("min(struct(seq, date_scraped, price_chf)) AS ad"),
    )
    is_intraday_change = "previous.date = date AND previous.price_chf != price_chf"
    history_stats = (
        with_previous_row(
            prices, build_price_sequence_spec(prices), ("date", "price_chf")
        )
        .groupBy("url")
        .agg(
            expr("count(*) AS n_prices"),
            expr("count_if(previous.price_chf = price_chf) AS n_repeats"),
            expr(
                f"count(DISTINCT IF({is_intraday_change}, date, NULL)) AS n_ambiguous_days"
            ),
            expr("min(struct(date, seq, price_chf)) AS opening"),
        )
    )
    issue_counts = listing_stats.join(history_stats, "url", "full").selectExpr(
        "url",
        *(
            f"bigint({count_sql}) AS {issue}"
            for issue, count_sql in _CONSISTENCY_CHECKS.items()
        ),
    )
    return issue_counts.unpivot(
        "url", list(_CONSISTENCY_CHECKS), "issue", "n_rows"
    ).filter("n_rows > 0")


def repaired_history(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Backfill missing opening prices, flagged as ``restored``, and drop consecutive duplicate prices."""
    first_dates = prices.groupBy("url").agg(expr("min(date) AS first_date"))
    opening_rows = opening_prices(stored_ads(listings)).join(first_dates, "url", "left")
    missing_rows = opening_rows.filter("first_date IS NULL OR first_date > date").drop(
        "first_date"
    )
    backfilled = prices.selectExpr("*", "false AS restored").unionByName(
        missing_rows.selectExpr("*", "true AS restored")
    )
    changes = get_change_points(
        backfilled, build_price_sequence_spec(prices), "price_chf"
    )
    return changes.select("url", "date", "seq", "price_chf", "restored")


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between the stored listings and their price history, per URL."""
    return find_consistency_issues(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "prices")
    )


def repair_price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the repaired history, with an opening price for every ad, to the new table ``repaired_prices``."""
    history = repaired_history(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "prices")
    )
    return (
        Store(spark, target)
        .commit({"repaired_prices": Replace(history)})
        .read("repaired_prices")
    )
