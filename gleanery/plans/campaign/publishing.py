"""Publish one delivery at a time as the three CSV tables. If validation fails, the previous output is preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gleanery.operators.sequences import build_slice_id_sql
from gleanery.operators.tables import split_tables
from gleanery.plans.campaign.cleaning import (
    CAMPAIGN_YEAR,
    TABLE_COLUMNS,
    validate_and_filter_deliveries,
    require_valid_deliveries,
)
from gleanery.plans.campaign.files import read_lines
from gleanery.sources.store import Replace, Store


def publish_delivery(lines: DataFrame, target: str, year: int = CAMPAIGN_YEAR) -> Store:
    """Overwrite the tables with the records in ``lines``, or raise `ValueError` naming the failed check."""
    records, report = validate_and_filter_deliveries(lines, year)
    require_valid_deliveries(report)
    return _publish(records, target)


def publish_deliveries(
    lines: DataFrame, target: str | None = None, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Process deliveries as one run each, in ascending id order.

    Returns each run's failed check, if any, and the latest valid delivery as of that run.
    All deliveries are validated in one pass, and only the last valid one is written.
    """
    records, report = validate_and_filter_deliveries(lines, year)
    runs = report.selectExpr(
        "*", "IF(stopped_by IS NULL, struct(delivery_id, n_records), NULL) AS passed"
    )
    if (
        latest_valid_id := runs.agg(F.max("passed.delivery_id")).first()[0]
    ) is not None:
        _publish(records.filter(records["delivery_id"] == latest_valid_id), target)
    return _with_latest_valid_delivery(runs).selectExpr(
        "delivery_id",
        "stopped_by",
        "first_line_no",
        "latest.delivery_id AS published_delivery_id",
        "latest.n_records AS n_published",
    )


def _publish(records: DataFrame, target: str | None) -> Store:
    tables = split_tables(records, TABLE_COLUMNS)
    return Store(records.sparkSession, target).commit(
        {name: Replace(df, "csv") for name, df in tables.items()}
    )


def _with_latest_valid_delivery(runs: DataFrame) -> DataFrame:
    """Add ``latest`` using a running maximum within id slices, so the global window sees only one row per slice."""
    sliced = runs.selectExpr("*", f"{build_slice_id_sql(runs, 'delivery_id')} AS slice")
    preceding_max_sql = "max(passed) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier"
    preceding_maxima = (
        sliced.groupBy("slice")
        .agg(expr("max(passed) AS passed"))
        .selectExpr("slice", preceding_max_sql)
    )
    running_max_sql = "max(passed) OVER (PARTITION BY slice ORDER BY delivery_id)"
    return sliced.join(preceding_maxima, "slice").selectExpr(
        "*", f"greatest({running_max_sql}, earlier) AS latest"
    )


def publish_campaign_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Overwrite the three CSV tables with the latest valid delivery, and report why any deliveries were rejected."""
    return publish_deliveries(read_lines(spark, data_dir), target, year)
