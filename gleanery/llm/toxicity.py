"""Train a toxicity classifier on labelled documents and score full texts in a single pass without a shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, xxhash64

from gleanery.llm.ordering import with_totals_before
from gleanery.llm.subwords import PoolingConfig, SubwordModel, train
from gleanery.llm.text import null_to_empty
from gleanery.operators.keyed import first_per_key, skew_join
from gleanery.sources.folders import scratch_table

_BYTES_PER_ROW = 64
_MODEL_SCHEMA = "rows array<bigint>, embeddings array<array<double>>, output array<array<double>>, bias array<double>"
_ZERO_SCORE_MODEL = SubwordModel(
    np.empty(0, np.int64), np.empty((1, 0)), np.zeros((2, 1)), np.array([np.inf, 0])
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_bytes: int = 16 << 20,
    averaging: PoolingConfig = PoolingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> SubwordModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic), using only their text as input.

    Training runs in a single task on a sample of distinct, untruncated texts. The sample is capped at
    ``max_training_bytes``, half per class, and is selected by text hash so that reruns are deterministic.

    Null keys, null labels and texts without a letter or digit are ignored. A text with conflicting labels is treated
    as toxic. If either class has no examples, the returned model scores every text 0.
    """
    texts = docs.select(
        col(key).alias("doc_id"),
        _sanitize_text(text).alias("text"),
        xxhash64(text).alias("lot"),
    )
    sampled_labels = scratch_table(
        _sample_training_set(texts, labels, max_training_bytes // 2)
    )
    if sampled_labels.select("label").distinct().count() < 2:
        return _ZERO_SCORE_MODEL
    # Every sampled text counts against the byte budget, which bounds the size of this broadcast.
    sample = first_per_key(
        texts.join(broadcast(sampled_labels), "lot"), ["lot"], ["text"]
    )
    training_df = (
        sample.repartition(1).sortWithinPartitions("lot").select("text", "label")
    )
    rows, *weights = training_df.mapInArrow(
        partial(_train_partition, averaging), _MODEL_SCHEMA
    ).collect()[0]
    return SubwordModel(np.array(rows, np.int64), *map(np.array, weights), averaging)


def toxicity_score(text: Column | str, model: SubwordModel) -> Column:
    """Return the probability that the full text is toxic. Nulls and texts without words score 0."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score_texts(_sanitize_text(text))


def score_toxicity(
    docs: DataFrame, model: SubwordModel, text: str = "text"
) -> DataFrame:
    """Add `toxicity_score` as ``toxicity``. Identical texts get the same score. Empty input gives empty output."""
    return docs.withColumn("toxicity", toxicity_score(text, model))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Keep the rows that score below ``threshold``. The schema is unchanged."""
    return docs.filter(toxicity_score(text, model) < threshold)


def _sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _sample_training_set(
    texts: DataFrame, labels: DataFrame, bytes_per_class: int
) -> DataFrame:
    """Return the text hash (``lot``) and ``label`` of each sampled example. Only hashes and lengths are shuffled."""
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS label")
        .filter("label IN (0, 1)")
        .distinct()
    )
    lengths = texts.filter(col("text").rlike(r"[\p{L}\p{N}]")).selectExpr(
        "doc_id", "lot", f"octet_length(text) + {_BYTES_PER_ROW} AS n_bytes"
    )
    examples = (
        skew_join(
            lengths.filter(f"n_bytes <= {bytes_per_class}"),
            valid_labels,
            ["doc_id"],
            "inner",
        )
        .groupBy("lot")
        .agg(F.max("label").alias("label"), F.max("n_bytes").alias("n_bytes"))
    )
    running_totals = with_totals_before(
        scratch_table(examples), ["lot"], {"spent": col("n_bytes")}, by=["label"]
    )
    return running_totals.filter(f"spent + n_bytes <= {bytes_per_class}").select(
        "lot", "label"
    )


def _train_partition(
    averaging: PoolingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sample = pa.concat_batches(list(batches))
    model = train(sample["text"], sample["label"].to_numpy(), averaging=averaging)
    types = {
        "rows": pa.list_(pa.int64()),
        "embeddings": pa.list_(pa.list_(pa.float64())),
    }
    model_fields = ("rows", "embeddings", "output", "bias")
    yield pa.record_batch(
        {
            name: pa.array([getattr(model, name).tolist()], types.get(name))
            for name in model_fields
        }
    )
