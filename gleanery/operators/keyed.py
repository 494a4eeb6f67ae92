"""Skew-tolerant per-key selection and joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull, row_number, xxhash64

from gleanery.operators.tables import get_shuffle_partitions

_SALTS_PER_PARTITION, _MAX_SALTS = 4, 1024


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark runs this as a group limit before the shuffle, so a map task emits at most ``n`` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, using the same pre-shuffle group limit as `top_n_per_key`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], support: float = 0.01
) -> list[int]:
    """Return up to 1 / ``support`` hashes for `skew_join`, covering all keys with that fraction of the rows."""
    return (
        df.select(xxhash64(*keys).alias("key_hash"))
        .freqItems(["key_hash"], support)
        .first()[0]
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[int] = (),
    salt: str = "*",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. ``how`` is an inner or a left join.

    Rows whose key hash is in ``hot`` (see `find_hot_keys`) are salted across partitions using the ``salt`` columns,
    and the lookup rows for only those keys are replicated per salt. Finding hot keys costs an extra scan, so by
    default skew is left to adaptive query execution (AQE).

    AQE broadcasts the lookup table if it turns out small, and otherwise splits skewed partitions. It can only split
    when both sides come directly from a shuffle, which is not the case after an aggregation on the join keys. Also
    joining on the key hash guarantees that shuffle, and lets the join sort by a number instead of by similar URLs.
    """
    left = df.withColumn("_key_hash", xxhash64(*keys))
    # Hashes depend on the data type, so cast to the left key types. A value that fails the cast cannot match anyway.
    schema = df.schema.toNullable()
    right = lookup.withColumn(
        "_key_hash",
        xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys)),
    )
    if not hot:
        return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
    is_hot = f"_key_hash IN ({', '.join(map(str, hot))})"
    n_salts = f"IF({is_hot}, {min(_SALTS_PER_PARTITION * get_shuffle_partitions(df), _MAX_SALTS)}, 1)"
    left = left.selectExpr("*", f"pmod(hash({salt}), {n_salts}) AS _salt")
    right = right.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS _salt")
    return left.join(right, ["_key_hash", "_salt", *keys], how).drop(
        "_key_hash", "_salt"
    )


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's keys exist in ``lookup``. Duplicate lookup keys do not duplicate rows."""
    distinct_keys = (
        lookup.select(*keys).distinct().selectExpr("*", f"true AS {flag_col}")
    )
    return skew_join(df, distinct_keys, keys).withColumn(flag_col, isnotnull(flag_col))
