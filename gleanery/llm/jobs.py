"""Jobs that run each operator on its full input table with production settings and return a flat result table."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2

from gleanery.llm.conversation_repair import repair_conversations, build_repair_report
from gleanery.llm.decontamination import find_contamination
from gleanery.llm.embedding_duplicates import find_duplicate_groups
from gleanery.llm.hard_negatives import mine_hard_negatives
from gleanery.llm.mixing import assign_round_robin_weights, plan_mix
from gleanery.llm.neighbours import build_index
from gleanery.llm.personal_data import find_personal_data, fit_span_model
from gleanery.llm.secret_scan import (
    HIGH_CONFIDENCE_PATTERNS,
    find_frequent_identifiers,
    scan_secrets,
)
from gleanery.llm.sharding import assign_shards
from gleanery.llm.simhash import find_near_duplicate_groups
from gleanery.llm.spans import format_spans
from gleanery.llm.subwords import SubwordModel
from gleanery.llm.text import null_to_empty, word_count
from gleanery.llm.token_counts import count_tokens
from gleanery.llm.toxicity import fit_toxicity, score_toxicity
from gleanery.llm.url_filter import Rule, apply_rules, fit_url_model, classify_urls
from gleanery.sources.tables import get_table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"budget_share": 1.5, "max_epochs": 2}
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 4, "max_distance": 4}
CONTAMINATION_OPTIONS = {"window_words": 13, "min_percent": 5}
TOXICITY_THRESHOLD = 0.5
N_SHARDS = 24
RECORD_HEADER_BYTES = 8
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix so that every source is near its target."""
    docs = read(spark, data_dir, "documents")
    sizes_df = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan_df = plan_mix(
        sizes_df,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        col("size"),
        **MIX_OPTIONS,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching benchmark items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read(spark, data_dir, "benchmark"), **CONTAMINATION_OPTIONS
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity_model(docs, read(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    recall: float = 0.99,
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``, excluding itself.

    The search probes enough index cells to reach approximately ``recall``; a recall of 1 scans all cells.
    """
    index = build_index(read(spark, data_dir, "embeddings"), recall=recall)
    return index.neighbours(col("vec_id") % query_every == 0, k)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read(spark, data_dir, "documents"), **NEAR_DUPLICATE_OPTIONS
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model when no rule matches.

    The model is trained on the Parquet table ``labelled_urls`` (url, verdict) if given, or else on rule-labelled URLs.
    """
    pages_df = read(spark, data_dir, "pages").select("page_id", "url")
    training_df = (
        spark.read.parquet(labelled_urls)
        if labelled_urls
        else apply_rules(pages_df, URL_RULES)
    )
    return classify_urls(pages_df, URL_RULES, fit_url_model(training_df)).drop("url")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII spans in each document, and count its email addresses, IP addresses, card and phone numbers."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_span_model(docs)
    return _build_span_report(
        find_personal_data(docs, model),
        [kind.name for kind in model.kinds if kind.certain],
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's tokens and flag those over the limit; by default with $TOKENIZER_DIR/byte_bpe_50k.json."""
    tokenizer_path = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_path).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, n_names: int = 2000, max_name_length: int = 64
) -> DataFrame:
    """Find the secrets in each document, and count its secret assignments, access keys and long hex strings.

    The corpus's ``n_names`` most common identifiers of up to ``max_name_length`` characters do not count as novel.
    """
    docs = read(spark, data_dir, "documents")
    frequent_identifiers = find_frequent_identifiers(
        docs, n_names, max_length=max_name_length
    )
    return _build_span_report(
        scan_secrets(docs, frequent_identifiers), list(HIGH_CONFIDENCE_PATTERNS)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, clustered by source, language and size."""
    metadata_df = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        record_bytes().alias("size"),
        text_checksum().alias("text_crc32"),
    )
    return shard_documents(metadata_df, col("size"), col("text_crc32")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.9
) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its group, which is the one to keep."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return find_duplicate_groups(vectors, min_cosine=min_cosine).drop("embedding")


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets for the embeddings whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read(spark, data_dir, "embeddings"), col("vec_id") % anchor_every == 0
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that restore a valid role order."""
    return build_repair_report(
        repair_conversations(read(spark, data_dir, "conversations"))
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """Train the toxicity model, excluding the held-out labels."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def shard_documents(docs: DataFrame, size: Column, checksum: Column) -> DataFrame:
    """Run `assign_shards` by source, language and size. Ties are broken by checksum to keep equal texts adjacent."""
    dimensions = [col("source"), col("lang"), size]
    return assign_shards(
        docs, dimensions, N_SHARDS, size=size, ties=[checksum, col("doc_id")]
    )


def record_bytes() -> Column:
    """Return the size in bytes of a document's shard record, including the header."""
    return _text_bytes() + RECORD_HEADER_BYTES


def text_checksum() -> Column:
    """Return the unsigned CRC-32 of a document's text, treating null as empty."""
    return crc32(null_to_empty("text").cast("binary"))


def _text_bytes() -> Column:
    return octet_length(null_to_empty("text")).cast("long")


def _is_held_out() -> Column:
    return expr("crc32(binary(string(doc_id))) % 5 <=> 0")


def _build_span_report(
    spans_df: DataFrame, high_confidence_kinds: Sequence[str]
) -> DataFrame:
    annotated_df = spans_df.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.is_certain) AS certain"
    )
    return annotated_df.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(col("certain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        source_mix,
        benchmark_contamination,
        toxicity_scores,
        nearest_embeddings,
        simhash_groups,
        url_verdicts,
        personal_data_spans,
        document_token_counts,
        secret_spans,
        document_shards,
        embedding_groups,
        hard_negatives,
        conversation_repairs,
    )
}
