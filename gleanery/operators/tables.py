"""General-purpose DataFrame helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated total size of the DataFrame's sources is within the broadcast join threshold."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return (
        n_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def prevent_filter_pushdown(column: Column) -> Column:
    """Block filter pushdown through an expensive column, which would duplicate its expression in the filter."""
    return explode(array(column))


def split_tables(
    df: DataFrame, projections: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return one DataFrame per named projection. Each keeps all rows, including duplicates."""
    return {name: df.select(*columns) for name, columns in projections.items()}


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union all sources by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
