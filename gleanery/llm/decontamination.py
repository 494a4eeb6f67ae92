"""Detect benchmark contamination in documents, so that a model is not evaluated on its training data.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Spark splits the benchmark items
into sliding word windows (n-grams), and each task searches its documents for all windows at once. Documents are never
replicated.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from gleanery.llm.frames import pack_columns, unpack_columns
from gleanery.llm.ragged import normalize_words, chunk_texts
from gleanery.llm.text import ascii_lower
from gleanery.llm.wu_manber import PatternSet
from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import prevent_filter_pushdown, union_sources
from gleanery.sources.folders import scratch_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_CHUNK_BYTES = 2 << 20
_BYTES_PER_WINDOW = 48
_ARRAY_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: float = 5,
    text: str = "text",
    max_block_bytes: int = 32 << 20,
) -> DataFrame:
    """Annotate each document with its matches against the word windows of ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds the columns
    ``n_words``, ``hit_words`` (zero-based positions of the words covered by a match), ``item_ids`` (distinct and
    sorted) and ``contaminated`` (true if there are matches and they cover at least ``min_percent`` of the words).

    Windows are sent to the tasks in blocks of about ``max_block_bytes``, based on their measured size. Each block
    after the first rescans the texts and materializes only its matches, which are joined to the documents at the end.

    Null and empty texts have no words or windows. Duplicate documents get the same result. Items with the same ID,
    including null, are treated as one item. A benchmark with no windows matches nothing, and an empty ``docs_df``
    produces empty output.
    """
    windows_df = scratch_table(extract_benchmark_windows(benchmark, window_words))
    item_id_type = windows_df.schema["item_id"].dataType.simpleString()
    blocks = _iter_window_blocks(windows_df, max_block_bytes)
    text_col = col("row")[text]
    matches_df = (
        pack_columns(docs_df)
        .withColumn("found", _search(text_col, next(blocks), item_id_type))
        .select("row", "found.*")
    )
    if block_match_dfs := [
        _match_texts_against_block(docs_df, col(text), block, item_id_type)
        for block in blocks
    ]:
        agg_exprs = (
            expr(f"flatten(collect_list({name})) AS more_{name}")
            for name in _ARRAY_COLUMNS
        )
        extra_matches_df = scratch_table(
            union_sources(*block_match_dfs).groupBy("digest").agg(*agg_exprs)
        )
        merged_cols = {
            name: expr(f"array_union({name}, nvl(more_{name}, array()))")
            for name in _ARRAY_COLUMNS
        }
        matches_df = skew_join(
            matches_df.withColumn("digest", sha2(text_col, 256)),
            extra_matches_df,
            ["digest"],
        ).withColumns(merged_cols)
    matches_df = matches_df.withColumns(
        {name: sort_array(name) for name in _ARRAY_COLUMNS}
    )
    n_hit_words = size("hit_words").cast("long")
    flagged_df = matches_df.withColumn(
        "contaminated",
        (n_hit_words > 0) & (n_hit_words * 100 >= col("n_words") * min_percent),
    )
    return unpack_columns(
        flagged_df, "n_words", "hit_words", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with the given options, leaving the columns unchanged."""
    return unpack_columns(
        find_contamination(
            pack_columns(docs_df, text=col(text)), benchmark, **options
        ).filter("NOT contaminated")
    )


def extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (window, item_id) pairs. Each word is surrounded by spaces, so only whole words match."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    tokenized_df = benchmark.select(
        "item_id",
        regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts_sql = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    ngram_sql = (
        f"concat(' ', array_join(slice(words, start, {window_words}), ' '), ' ')"
    )
    windows_df = tokenized_df.filter("size(words) > 0").selectExpr(
        f"explode(transform({starts_sql}, start -> {ngram_sql})) AS window", "item_id"
    )
    return windows_df.distinct()


def _iter_window_blocks(
    windows_df: DataFrame, max_block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the windows into one or more blocks, yielding each as a (window, item_id_list) Arrow table."""
    n_bytes = (
        windows_df.agg(F.sum(octet_length("window") + _BYTES_PER_WINDOW)).first()[0]
        or 1
    )
    n_blocks = ceil(n_bytes / max_block_bytes)
    for block_id in range(n_blocks):
        block = windows_df.filter(
            f"pmod(xxhash64(window, item_id), {n_blocks}) = {block_id}"
        ).toArrow()
        yield block.group_by("window").aggregate([("item_id", "list")])


def _match_texts_against_block(
    docs_df: DataFrame, text: Column, block: pa.Table, item_id_type: str
) -> DataFrame:
    """Return a scratch table of one block's matches, with one row per distinct matched text, keyed by ``digest``."""
    results_df = docs_df.select(
        text.alias("text"), _search(text, block, item_id_type).alias("found")
    )
    matches_df = results_df.withColumn(
        "found", prevent_filter_pushdown(col("found"))
    ).filter("size(found.hit_words) > 0")
    return scratch_table(
        matches_df.select(sha2("text", 256).alias("digest"), "found.*").distinct()
    )


def _search(text: Column, block: pa.Table, item_id_type: str) -> Column:
    patterns = PatternSet(block["window"].combine_chunks())
    items = block["item_id_list"].combine_chunks()

    @arrow_udf(f"n_words bigint, hit_words array<int>, item_ids array<{item_id_type}>")
    def search_windows(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_matches(chunk, patterns, items)
                for chunk in chunk_texts(texts, _CHUNK_BYTES)
            ]
        )

    return search_windows(text)


def _find_matches(
    texts: pa.Array, patterns: PatternSet, items: pa.ListArray
) -> pa.StructArray:
    normalized_bytes, space_positions, word_offsets = normalize_words(
        texts, _BYTE_TRANSLATION_TABLE
    )
    doc_offsets = space_positions[word_offsets].tolist()
    is_covered = np.zeros(len(normalized_bytes), bool)
    windows_by_doc = defaultdict(set)
    for start, end, window_id in patterns.occurrences(normalized_bytes.tobytes()):
        doc_index = bisect_right(doc_offsets, start) - 1
        # The texts are concatenated for the search, so skip matches that cross a document boundary.
        if end - 1 <= doc_offsets[doc_index + 1]:
            is_covered[start : end - 1] = True
            windows_by_doc[doc_index].add(window_id)
    item_ids = [[]] * len(texts)
    for doc_index, window_ids in windows_by_doc.items():
        item_ids[doc_index] = (
            items.take(list(window_ids)).flatten().unique().to_pylist()
        )
    hit_indices = np.flatnonzero(is_covered[space_positions])
    hit_offsets = np.searchsorted(hit_indices, word_offsets)
    word_positions = hit_indices - np.repeat(word_offsets[:-1], np.diff(hit_offsets))
    hit_words = pa.ListArray.from_arrays(
        hit_offsets.astype(np.int32), word_positions.astype(np.int32)
    )
    return pa.StructArray.from_arrays(
        [np.diff(word_offsets), hit_words, pa.array(item_ids, items.type)],
        ["n_words", "hit_words", "item_ids"],
    )
