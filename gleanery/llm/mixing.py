"""Mix sources to target weights by systematic sampling.

Every document in a source has the same expected number of copies: the source's target divided by its size. The
running total of these expectations is shifted by one random offset per source, and a document is emitted once for each
integer that its interval crosses. Its copy count is therefore always its expectation rounded down or up. Documents are
ordered by size, so a source's sampled word count differs from its target by at most the size of its longest document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gleanery.llm.frames import (
    materialize_with_row_ids,
    pack_columns,
    pack_with_ids,
    unpack_columns,
)
from gleanery.llm.ordering import with_totals_before
from gleanery.operators.keyed import find_hot_keys, skew_join
from gleanery.sources.folders import scratch_table

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(21, 14)"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of ``copies`` to include in the mix.

    ``weights`` has the columns (source, weight). The budget is ``budget_share`` times the total size, and is allocated
    to the sources by `compute_source_targets`. The same rows and seed always give the same sample.

    Null is treated as a regular source, and a source without a weight gets no copies. A null or negative size counts as
    0; such documents are sampled like the rest of their source, unless its total size is 0. Duplicate rows, and rows
    with null or duplicate keys, are treated as separate documents. Empty input gives an empty plan.
    """
    packed_df = materialize_with_row_ids(
        pack_columns(
            docs,
            stratum=struct(col(source).alias("name")),
            size=greatest(size.cast("long"), lit(0)),
            lot=xxhash64(key, lit(seed)),
        )
    )
    source_weights_df = weights.groupBy(
        struct(col("source").alias("name")).alias("stratum")
    ).agg(F.sum("weight").alias("weight"))
    sources_df = (
        packed_df.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "stratum", "left")
    )
    targets_df = compute_source_targets(
        sources_df, budget_share, max_epochs
    ).withColumns(
        {
            "expected": zeroifnull(try_divide("target", "source_size")).cast(
                _COPIES_TYPE
            ),
            "offset": (
                pmod(xxhash64("stratum", lit(seed)), lit(2**40)) / 2**40
            ).cast(_COPIES_TYPE),
        }
    )
    joined_df = skew_join(
        packed_df,
        targets_df,
        ["stratum"],
        hot=find_hot_keys(packed_df, ["stratum"]),
        salt="row_id",
    )
    sort_cols = ["size", "lot", "row_id"]
    running_totals_df = with_totals_before(
        joined_df, sort_cols, {"before": col("expected")}, by=["stratum"], load="size"
    )
    copies = expr("bigint(floor(offset + before + expected) - floor(offset + before))")
    return unpack_columns(
        running_totals_df.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, **options
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as many times as `plan_mix` specifies with these options.

    Sampling uses only sources, keys and sizes. The full rows are shuffled once, evenly, to join with the plan.
    """
    source = options.pop("source", "source")
    key = options.pop("key", "doc_id")
    packed_df = pack_with_ids(docs, source=col(source), doc_id=col(key), size=size)
    plan_df = plan_mix(packed_df.drop("row"), weights, col("size"), **options).filter(
        "copies > 0"
    )
    sampled_df = packed_df.select("row", "row_id").join(
        plan_df.select("row_id", "copies").hint("shuffle_hash"), "row_id"
    )
    return unpack_columns(sampled_df.select("row", explode(sequence(lit(1), "copies"))))


def compute_source_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess
    is redistributed among the other sources until none exceeds its cap. A null or negative weight counts as 0.
    """
    sources_df = scratch_table(
        sources_df.withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )
    )
    cap = col("source_size") * float(max_epochs)
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * budget_per_weight
        remaining_budget = F.sum("source_size") * budget_share - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        n_capped, next_budget_per_weight = sources_df.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight")))),
        ).first()
        if n_capped <= prev_n_capped or next_budget_per_weight is None:
            return sources_df.withColumn(
                "target", least(cap, col("weight") * budget_per_weight)
            )
        budget_per_weight = next_budget_per_weight
        prev_n_capped = n_capped


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...], source: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning the weights round-robin to the sources sorted by code point, nulls last."""
    sources_df = scratch_table(
        docs.select(
            isnull(source).alias("is_null"), col(source).alias("source")
        ).distinct()
    )
    ranked_df = with_totals_before(sources_df, ["is_null", "source"], {"place": lit(1)})
    return ranked_df.select(
        "source",
        lit(list(weight_cycle))[(col("place") % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )
