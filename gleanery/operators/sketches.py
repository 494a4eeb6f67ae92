"""Distributed sketches for approximate set membership and frequent values."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import is_broadcastable
from gleanery.sources.folders import checkpoint

# Five bits per key in a 64-bit word shared by four keys: 2 bytes per key, with about 0.5% false positives.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5
_WORDS_PER_BLOCK = 256
_MIN_WORDS = 1024
_MAX_RUNTIME_FILTER_WORDS = 1 << 21
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_bit_hash, {6 * bit}) & 63))"
    for bit in range(_BITS_PER_KEY)
)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of a column's values as a DataFrame, so it does not have to fit on one machine.

    All bits of a key are stored in one word, so a membership test is a single equi-join.
    """
    hashes = _with_hashes(df, column).select("_word_hash", "_bit_hash").distinct()
    n_words = max(_MIN_WORDS, hashes.count() // _KEYS_PER_WORD)
    words = hashes.groupBy(expr(f"pmod(_word_hash, {n_words}) AS word")).agg(
        expr(f"bit_or({_BIT_MASK_SQL}) AS bits")
    )
    return (
        words.groupBy(expr(f"word DIV {_WORDS_PER_BLOCK} AS block"))
        .agg(
            expr(
                f"sort_array(collect_list(struct(int(word % {_WORDS_PER_BLOCK}) AS slot, bits))) AS words"
            )
        )
        .selectExpr(f"{n_words}L AS n_words", "block", "words")
    )


def with_bloom_test(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every value in a filter from `build_bloom_filter` and for a few false positives."""
    size_row = bloom_filter.select("n_words").first()
    words = bloom_filter.selectExpr("block", "inline(words)").selectExpr(
        f"block * {_WORDS_PER_BLOCK} + slot AS _word", "bits AS _bits"
    )
    probes = _with_hashes(df, column).selectExpr(
        *df.columns,
        f"pmod(_word_hash, {size_row.n_words if size_row else 1}) AS _word",
        f"{_BIT_MASK_SQL} AS _mask",
    )
    return skew_join(probes, words, ["_word"]).selectExpr(
        *df.columns, f"(_bits & _mask) <=> _mask AS {flag_col}"
    )


def build_runtime_filter(keys_df: DataFrame, column: str, n_keys: int) -> Column:
    """Build a Bloom filter predicate on another table's ``column`` that matches every value in ``keys_df``.

    Spark pushes it down to that table's scans, so a join with the keys shuffles little more than the matching rows.
    The filter is a subquery of two bytes per key, capped at 16 MiB. Exceeding eight million keys or underestimating
    ``n_keys`` only raises the otherwise low false positive rate.
    """
    n_words = min(max(_MIN_WORDS, n_keys // _KEYS_PER_WORD), _MAX_RUNTIME_FILTER_WORDS)
    word_index = expr(f"int(pmod(xxhash64({column}), {n_words}))")
    mask = expr(_BIT_MASK_SQL.replace("_bit_hash", f"xxhash64(xxhash64({column}))"))
    zero_words = keys_df.sparkSession.range(0, n_words, 1, 1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(keys_df.select(word_index, mask))
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
    )
    bloom_filter = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return get(bloom_filter, word_index).bitwiseAND(mask) == mask


def apply_runtime_filter(
    df: DataFrame, keys_df: DataFrame, column: str, n_keys: int | None = None
) -> DataFrame:
    """Prefilter ``df`` for a join with ``keys_df`` using `build_runtime_filter`, unless ``df`` can be broadcast."""
    if is_broadcastable(df):
        return df
    return df.filter(
        build_runtime_filter(
            keys_df, column, keys_df.count() if n_keys is None else n_keys
        )
    )


def _with_hashes(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"xxhash64({column}) AS _word_hash",
        f"xxhash64(xxhash64({column})) AS _bit_hash",
    )


def find_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Find the frequent values (heavy hitters) of a non-null string column in one pass.

    Each Arrow batch reports only values whose fraction of its rows exceeds ``support``, so the shuffle is small and
    ``n_rows`` undercounts by at most ``support * n_total``. Every value with a frequency of at least twice
    ``support`` is returned, and none with a frequency below ``support``.
    """

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(pc.value_counts(batch.column(0)))
            yield counts.filter(pc.greater(counts["counts"], support * batch.num_rows))
            # Emit the batch's row count under a null sentinel value.
            yield pa.record_batch(
                {"values": [None], "counts": [batch.num_rows]}, counts.schema
            )

    batch_counts = (
        df.select(column)
        .mapInArrow(count_batch_values, "values STRING, counts BIGINT")
        .toDF(column, "n_rows")
    )
    totals = checkpoint(batch_counts.groupBy(column).agg(expr("sum(n_rows) AS n_rows")))
    n_total = totals.filter(f"{column} IS NULL").select("n_rows").scalar()
    return totals.withColumn("n_total", n_total).filter(
        f"{column} IS NOT NULL AND n_rows >= {support} * n_total"
    )
