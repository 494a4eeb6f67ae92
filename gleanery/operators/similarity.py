"""An exact edit distance join that avoids comparing all pairs in a group.

When a text is split into three segments, two edits leave at least one unchanged, so only texts that share a segment
are compared (Li et al., "Pass-Join", VLDB 2012). Very frequent segments, such as "chemin de", are not selective
enough. Texts with those segments are joined on variants with up to two characters deleted (Bocek et al., "FastSS",
2007), which needs more join keys per text but matches only near neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import get_shuffle_partitions
from gleanery.sources.folders import checkpoint

# (this text's length minus the indexed text's length, segment index in the indexed text, shift of that segment)
_INDEX_SEGMENTS = [(0, segment, 0) for segment in range(3)]
_PROBE_SEGMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(-2, 3)
    for segment, shift in [
        (0, 0),
        (2, length_diff),
        *((1, shift) for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1),
    ]
]


def find_pairs_within_two_edits(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_threshold: int = 250
) -> DataFrame:
    """Return all distinct pairs of ``text`` values with equal keys and an edit distance of at most two code points.

    The result has the keys, ``left_text``, ``right_text`` and ``edits``. Segments shared by more than
    ``hot_threshold`` left texts fall back to deletion signatures; the threshold affects only performance.
    """
    index = _generate_segment_signatures(
        _get_distinct_texts(left, keys), keys, _INDEX_SEGMENTS
    )
    probes = _generate_segment_signatures(
        _get_distinct_texts(right, keys), keys, _PROBE_SEGMENTS
    )
    hot_keys = checkpoint(
        index.groupBy("signature")
        .count()
        .filter(f"count > {hot_threshold}")
        .select("signature")
    )
    if hot_keys.isEmpty():
        return _join_and_verify_candidates(index, probes, keys).distinct()
    hot_texts = (
        _get_distinct_texts(skew_join(df, hot_keys, ["signature"], "left_semi"), keys)
        for df in (index, probes)
    )
    hot_matches = _join_and_verify_candidates(
        *(_generate_deletion_signatures(texts, keys) for texts in hot_texts), keys
    )
    rare_segments = skew_join(index, hot_keys, ["signature"], "left_anti")
    return (
        _join_and_verify_candidates(rare_segments, probes, keys)
        .unionByName(hot_matches)
        .distinct()
    )


def _get_distinct_texts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate texts per key and spread them across all partitions before they are exploded."""
    return (
        df.select(*keys, "text")
        .distinct()
        .repartition(get_shuffle_partitions(df), *keys, "text")
    )


def _generate_segment_signatures(
    texts: DataFrame, keys: Sequence[str], segments: list[tuple[int, int, int]]
) -> DataFrame:
    return (
        texts.selectExpr(
            "*",
            f"inline(array({', '.join(map(str, segments))})) AS (growth, third, shift)",
        )
        .selectExpr("*", "length(text) - growth AS n")
        .selectExpr(
            "*",
            "third * n DIV 3 + shift AS start",
            "(third + 1) * n DIV 3 - third * n DIV 3 AS size",
        )
        .filter("n >= 0 AND start >= 0 AND start + size <= n + growth")
        .selectExpr(
            *keys,
            "text",
            f"xxhash64({', '.join(keys)}, n, third, substr(text, start + 1, size)) AS signature",
        )
    )


def _generate_deletion_signatures(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each variant formed by deleting position ``i`` and then position ``j`` of the remainder.

    A position past the end deletes nothing. In a run of identical characters, only the first is tried.
    """
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .filter("i = 1 OR substr(text, i, 1) != substr(text, i - 1, 1)")
        .selectExpr("*", "overlay(text, '', i, 1) AS rest")
        .selectExpr("*", "explode(sequence(i, greatest(i, length(text)))) AS j")
        .filter("j = i OR substr(rest, j, 1) != substr(rest, j - 1, 1)")
        .selectExpr(
            *keys,
            "text",
            f"xxhash64({', '.join(keys)}, overlay(rest, '', j, 1)) AS signature",
        )
    )


def _join_and_verify_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    left = left.withColumnRenamed("text", "left_text")
    right = right.withColumnRenamed("text", "right_text")
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it might broadcast a very large side.
    candidates = skew_join(right, left.hint("merge"), ["signature", *keys], "inner")
    distances = candidates.selectExpr(
        *keys,
        "left_text",
        "right_text",
        "levenshtein(left_text, right_text, 2) AS edits",
    )
    return distances.filter("edits >= 0")
