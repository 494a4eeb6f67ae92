"""Build a cleaned, mixed and sharded training corpus from a table of documents.

Each stage consumes the full output of the previous one. Intermediate results are written to shared storage and read
back, so losing an executor recomputes at most part of one stage. Every stage preserves all input columns, except for
the three that the last stage sets. Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm import jobs
from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.mixing import assign_round_robin_weights, mix_sources
from gleanery.llm.simhash import drop_near_duplicates
from gleanery.llm.text import word_count
from gleanery.llm.toxicity import drop_toxic
from gleanery.sources.folders import scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs,
        jobs.train_toxicity_model(docs, jobs.read(spark, sf_dir, "labels")),
        jobs.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. All null and empty texts form one group."""
    return drop_near_duplicates(docs, **jobs.NEAR_DUPLICATE_OPTIONS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark"), **jobs.CONTAMINATION_OPTIONS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to approximate its target. Copies keep the original id."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS),
        word_count("text"),
        **jobs.MIX_OPTIONS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``curve_index``, ``shard`` and ``slot``, overwriting any values from a previous sharding run.

    Every row gets its own slot, including duplicates and rows with nulls.
    """
    return jobs.shard_documents(docs, jobs.record_bytes(), jobs.text_checksum())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Write the result with `gleanery.llm.sharding.write_shards`."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
