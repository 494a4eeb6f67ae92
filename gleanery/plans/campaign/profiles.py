"""Profile categorical columns: raw-to-cleaned value mappings and distribution drift across deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.functions.parsing import month_number
from gleanery.operators.keyed import skew_join
from gleanery.plans.campaign.cleaning import FLAG_MAPPINGS, clean_records
from gleanery.sources.folders import checkpoint
from gleanery.sources.tables import read_table

CATEGORICAL_COLUMNS = ("job", "marital", "education", *FLAG_MAPPINGS)


def count_value_mappings(raw: DataFrame) -> DataFrame:
    """Count the records for each raw categorical or month value, alongside its cleaned value as a string."""
    cleaned = clean_records(raw.selectExpr("*", "struct(*) AS raw")).withColumn(
        "month", month_number(raw["month"])
    )
    stack_args = ", ".join(
        f"'{name}', raw.{name}, string({name})"
        for name in (*CATEGORICAL_COLUMNS, "month")
    )
    mappings = cleaned.selectExpr(
        f"stack({len(CATEGORICAL_COLUMNS) + 1}, {stack_args}) AS (column_name, delivered, cleaned)"
    )
    return mappings.groupBy(mappings.columns).agg(expr("count(*) AS n_records"))


def compute_delivery_drift(raw: DataFrame) -> DataFrame:
    """Compute the total variation ``distance`` from the overall distribution, per delivery and categorical column.

    This is the fraction of a delivery's records that would have to change to match the overall distribution. It
    equals the sum of the positive differences in relative frequency, so values absent from a delivery need no rows.
    """
    unpivoted = raw.unpivot(
        "delivery_id", list(CATEGORICAL_COLUMNS), "column_name", "text"
    )
    counts = checkpoint(
        unpivoted.groupBy(
            "delivery_id", "column_name", expr("struct(text) AS value")
        ).count()
    )
    group_keys_by_total = {
        "n_value": ["column_name", "value"],
        "n_records": ["delivery_id", "column_name"],
        "n_all": ["column_name"],
    }
    with_totals = counts
    for total_column, keys in group_keys_by_total.items():
        with_totals = skew_join(
            with_totals,
            counts.groupBy(*keys).agg(expr(f"sum(count) AS {total_column}")),
            keys,
        )
    distance = expr("sum(greatest(count / n_records - n_value / n_all, 0)) AS distance")
    return with_totals.groupBy("delivery_id", "column_name", "n_records").agg(distance)


def campaign_value_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaned value and record count for each raw category, flag and month value."""
    return count_value_mappings(read_table(spark, data_dir, "campaign_raw"))


def campaign_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each delivery's categorical distributions, which row-level checks cannot detect."""
    return compute_delivery_drift(read_table(spark, data_dir, "campaign_raw"))
