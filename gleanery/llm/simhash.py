"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002).

Each text is read once and hashed to 64 bits. Fingerprints are deduplicated before the similarity search, so exact
duplicates add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from gleanery.llm.components import find_connected_components
from gleanery.llm.frames import materialize_with_row_ids, pack_columns, unpack_columns
from gleanery.llm.pigeonhole import find_hamming_edges
from gleanery.llm.text import null_to_empty
from gleanery.operators.keyed import first_per_key, find_hot_keys, skew_join
from gleanery.sources.folders import scratch_table

_HASH_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace and A to Z are lowercased. Each shingle of ``shingle_words`` words (or the
    whole text, if shorter) is joined with spaces and hashed with XXH64. An output bit is set if it is set in more than
    half of the shingle hashes. Returns 0 for null texts and texts with no words.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row per input row, dropping all other columns.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is the smallest key
    in the connected component. Null texts and texts with no words have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every key in the component is null. Empty input
    produces empty output.
    """
    fingerprints_df = materialize_with_row_ids(
        docs.select(
            col(key).alias("doc_id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    representatives_df = _select_component_representatives(
        fingerprints_df, "doc_id", max_distance
    )
    grouped_df = skew_join(
        fingerprints_df,
        representatives_df,
        ["fingerprint"],
        hot=find_hot_keys(fingerprints_df, ["fingerprint"]),
        salt="row_id",
    )
    return grouped_df.selectExpr("doc_id", "fingerprint", "first AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep exactly one row, with its columns unchanged, from each `find_near_duplicate_groups` group.

    The row with the smallest key is kept, with nulls last. Ties are broken by text hash, and arbitrarily among rows
    with the same key and text. Texts are shuffled at most once, by key and text hash, so duplicates cause no skew.
    """
    dedup_key = concat_ws(" ", xxhash64(text), key)
    sort_key = struct(
        isnull(key), col(key).alias("key"), dedup_key.alias("identity")
    ).alias("order")
    fingerprints_df = scratch_table(
        docs.select(sort_key, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    representatives_df = (
        _select_component_representatives(fingerprints_df, "order", max_distance)
        .filter("is_first")
        .select("first.identity")
    )
    distinct_df = first_per_key(
        pack_columns(docs, identity=dedup_key), ["identity"], ["identity"]
    )
    return unpack_columns(distinct_df.join(representatives_df, "identity", "left_semi"))


def _select_component_representatives(
    fingerprints_df: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with ``first``, the minimum ``order_col`` value in its connected component.

    ``is_first`` indicates whether that minimum belongs to the fingerprint itself.
    """
    distinct_df = scratch_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min(order_col).alias("own"))
    )
    components_df = find_connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    matched_df = scratch_table(distinct_df.join(components_df, "fingerprint"))
    representatives_df = skew_join(
        matched_df,
        matched_df.groupBy("root").agg(F.min("own").alias("first")),
        ["root"],
    )
    return distinct_df.join(
        representatives_df.select("fingerprint", "first"), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(first, own) AS first",
        "first IS NULL OR first = own AS is_first",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
