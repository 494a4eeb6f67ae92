from collections import Counter, defaultdict
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gleanery.llm.jobs import source_mix
from gleanery.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from gleanery.llm.text import word_count
from gleanery.sources.folders import scratch_table
from tests.llm.support import (
    assert_clashing_columns_kept,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import (
    get_data_dir,
    evaluate_column_function,
    create_df,
    collect_sorted_rows,
    settings,
)

SIZES_SCHEMA = "doc_id BIGINT, source STRING, words BIGINT"
WEIGHTS_SCHEMA = "source STRING, weight INT"


def reference_budget_reallocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while uncapped := [name for name in sizes if name not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: budget_per_weight * weights[name] for name in uncapped
            }
        capped |= newly_capped
    return capped


def test_job_meets_source_targets_within_one_document(spark):
    documents = query_supplied_tables("SELECT doc_id, source, text FROM documents")
    sizes = {doc_id: len(text.encode().split()) for doc_id, _, text in documents}
    totals = Counter()
    for doc_id, source, _ in documents:
        totals[source] += sizes[doc_id]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = reference_budget_reallocation(totals, weights, 1.5 * totals.total(), 2)
    plan = defaultdict(list)
    for row in source_mix(spark, get_data_dir("sf0.01")).collect():
        plan[row.source].append(row)
    assert {row.doc_id: row.size for rows in plan.values() for row in rows} == sizes
    for source, rows in plan.items():
        rate = targets[source] / totals[source]
        assert all(
            (row.source_size, row.target)
            == (totals[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert all(
            row.taken in (floor(rate) * row.size, ceil(rate) * row.size) for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )


@pytest.mark.parametrize(
    "share, expected",
    [
        (1.5, [20, 200, 1445, 0, 0]),
        (0.1, [20, 60.666667, 30.333333, 0, 0]),
        (9, [20, 200, 1800, 0, 0]),
    ],
)
def test_reallocates_excess_budget_until_targets_are_within_caps(share, expected):
    sources = [
        ("a", 10, 5),
        ("b", 100, 2),
        ("c", 900, 1),
        ("d", 0, 7),
        ("e", 100, None),
    ]
    targets = compute_source_targets(
        create_df(sources, "source STRING, source_size BIGINT, weight INT"), share, 2
    )
    assert [
        target for _, target in collect_sorted_rows(targets.select("source", "target"))
    ] == pytest.approx(expected)


def test_sampling_depends_on_seed_but_not_partitioning():
    rng = Random(1)
    docs = create_df(
        [
            (n, rng.choice(["hot", "hot", "b", None]), rng.randint(0, 9))
            for n in range(600)
        ],
        SIZES_SCHEMA,
    )
    weights = create_df([("hot", 1), ("b", 1), (None, 1)], WEIGHTS_SCHEMA)

    def sample_copy_counts(df, seed):
        return collect_sorted_rows(
            plan_mix(df, weights, col("words"), seed=seed).select("doc_id", "copies")
        )

    baseline = sample_copy_counts(docs, 0)
    with settings({"spark.sql.shuffle.partitions": "7"}):
        assert sample_copy_counts(docs.repartition(5), 0) == baseline
    assert sample_copy_counts(docs, 1) != baseline


def test_handles_duplicate_rows_null_keys_and_clashing_columns():
    docs = create_df(
        [(None, None, 4)] * 10 + [(1, "a", 4)] * 10 + [(2, "unweighted", None)],
        SIZES_SCHEMA,
    )
    input_df = with_clashing_columns(docs).withColumn("copies", lit("mine"))
    mixed_df = mix_sources(
        input_df, create_df([(None, 3), ("a", 1)], WEIGHTS_SCHEMA), col("words")
    )
    rows = mixed_df.collect()
    assert mixed_df.columns == input_df.columns
    assert Counter((row.doc_id, row.copies) for row in rows) == {
        (None, "mine"): 15,
        (1, "mine"): 5,
    }
    assert_clashing_columns_kept(rows)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, "a", None)]])
def test_empty_or_zero_size_input_yields_no_copies(rows):
    docs = create_df(rows, SIZES_SCHEMA)
    plan = plan_mix(docs, assign_round_robin_weights(docs, (1,)), col("words"))
    assert collect_sorted_rows(plan.select("size", "target", "copies")) == [
        (0, 0.0, 0)
    ] * len(rows)


def test_round_robin_weights_follow_code_point_order_with_nulls_last():
    docs = create_df(
        [(source,) for source in ["é", None, "b", "Z", "b", "", "🙂", "\uffee"]],
        "source STRING",
    )
    expected = {"": 5, "Z": 2, "b": 1, "é": 5, "\uffee": 2, "🙂": 1, None: 5}
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == expected


def test_word_count_splits_on_ascii_whitespace_only():
    assert evaluate_column_function(
        word_count, [None, "", " a\tb\x0bc\u00a0d ", "w " * 300_000]
    ) == [0, 0, 3, 300_000]


def test_mix_matches_reference_systematic_sample_without_copying_input_table():
    rng = Random(35)
    rows = [
        (n, rng.choice(["hot", "hot", "b", None]), rng.randint(0, 9))
        for n in range(400)
    ]
    docs = scratch_table(create_df(rows + rows[:30], SIZES_SCHEMA).repartition(3))
    weights = {"hot": 1, "b": 3, None: 2}
    sort_hash = xxhash64("doc_id", lit(7))
    offset = pmod(xxhash64("source", lit(7)), lit(2**40)) / 2**40
    by_source = defaultdict(list)
    for row in sorted(
        docs.select(
            "words", sort_hash, "doc_id", "source", offset.alias("offset")
        ).collect()
    ):
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.words for row in source_rows)
        for source, source_rows in by_source.items()
    }
    expected = Counter()
    for source, target in reference_budget_reallocation(
        sizes, weights, sum(sizes.values()), 2
    ).items():
        rate = target / sizes[source]
        for i, row in enumerate(by_source[source]):
            expected[row.doc_id] += floor(row.offset + (i + 1) * rate) - floor(
                row.offset + i * rate
            )
    mixed_df = mix_sources(
        docs, create_df(list(weights.items()), WEIGHTS_SCHEMA), col("words"), seed=7
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert set(docs.inputFiles()) <= set(mixed_df.inputFiles())
