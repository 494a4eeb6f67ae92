import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from gleanery.llm import decontamination
from gleanery.llm.decontamination import drop_contaminated, find_contamination
from gleanery.llm.jobs import benchmark_contamination
from gleanery.llm.wu_manber import PatternSet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    collect_sorted,
    make_documents,
    generate_prose,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_final_plan, create_df

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def words_of(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_hits(texts: list, items: list) -> list[tuple]:
    ngrams = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngrams[words[start : start + 13]].add(item_id)
    lengths, results = set(map(len, ngrams)), []
    for words in map(words_of, texts):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngrams
        ]
        hit_items = {
            item_id for i, n in matches for item_id in ngrams[words[i : i + n]]
        }
        results.append(
            (
                len(words),
                sorted({i + offset for i, n in matches for offset in range(n)}),
                sorted(hit_items),
            )
        )
    return results


@hypothesis_settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.lists(st.integers(1, 90), max_size=8),
    st.integers(0, 1500),
)
def test_pattern_search_matches_brute_force(rng, lengths, n_bytes):
    text = bytes(rng.choices(b"ab\0", [9, 2, 1], k=n_bytes))
    patterns = [text[rng.randint(0, n_bytes) :][:length] or b"c" for length in lengths]
    expected = [
        (start, start + len(pattern), pattern_id)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(n_bytes)
        if text.startswith(pattern, start)
    ]
    assert sorted(
        PatternSet(pa.array(patterns, pa.binary())).occurrences(text)
    ) == sorted(expected)


def test_patterns_with_shared_prefix_avoid_linear_scan():
    # A linear scan would need a billion comparisons and would not finish.
    template = (
        b" the following are multiple choice questions with answers about the topic "
    )
    patterns = [b"%s%05d " % (template, pattern_id) for pattern_id in range(50_000)]
    matches = PatternSet(pa.array(patterns)).occurrences(
        b"".join(patterns[:20_000]) + template
    )
    assert sorted(matches) == [
        (n * len(patterns[0]), (n + 1) * len(patterns[0]), n) for n in range(20_000)
    ]


def test_job_matches_reference_without_shuffling_documents(spark):
    texts = query_supplied_tables("SELECT doc_id, text FROM documents ORDER BY doc_id")
    expected = []
    for (doc_id, _), (n, hits, items) in zip(
        texts,
        reference_hits([t for _, t in texts], query_supplied_tables("FROM benchmark")),
    ):
        digest = sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n,
                len(hits),
                len(items),
                digest,
                bool(hits) and 20 * len(hits) >= n,
            )
        )
    result = benchmark_contamination(spark, get_data_dir("sf0.01"))
    assert collect_sorted(result) == expected
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_final_plan(result)


@pytest.mark.parametrize("max_block_bytes", [1 << 20, 2500])
def test_edge_case_texts_and_short_items_match_reference_for_any_block_size(
    max_block_bytes,
):
    rng = Random(4)
    passage = generate_prose(rng, 30)
    items = [
        (10, passage),
        (9, passage),
        (9, "ONE"),
        (2, "Ünï, 東京"),
        (3, None),
        (4, " ?! "),
        (5, "end ha ha"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        passage.upper().replace(" ", " -\n"),
        " ".join(passage.split()[:12]),
        "x" + " ".join(passage.split()[:13]),
        f"{generate_prose(rng, 500_000)} {passage}",
        *["the end", "ha ha", "end ha ha end ha ha", "someone"] * 3,
    ]
    result = find_contamination(
        make_documents(texts).coalesce(1),
        create_df(items, ITEMS_SCHEMA),
        max_block_bytes=max_block_bytes,
    )
    assert [row[1:4] for row in collect_sorted(result.drop("text"))] == reference_hits(
        texts, items
    )


def test_additional_blocks_persist_hits_without_document_text(monkeypatch):
    captured = []
    original = decontamination.scratch_table
    monkeypatch.setattr(
        decontamination,
        "scratch_table",
        lambda df: captured.append(original(df)) or captured[-1],
    )
    items = [(item_id, f"item number {item_id}") for item_id in range(12)]
    texts = ["marker, and item number 3, item number 7, item number 11"] * 50 + [
        "a clean marker"
    ]
    result = find_contamination(
        make_documents(texts), create_df(items, ITEMS_SCHEMA), max_block_bytes=300
    )
    assert [row[1:4] for row in collect_sorted(result.drop("text"))] == reference_hits(
        texts, items
    )
    assert len(captured) == 4 and all(table.count() <= 1 for table in captured[1:])
    assert "marker" not in str([table.collect() for table in captured])


def test_contamination_threshold_is_five_percent_of_words():
    texts = ["leak" + " w" * 19, "leak" + " w" * 20, None, "leak", "leak"]
    docs = with_clashing_columns(
        make_documents(texts, [1, 2, 3, None, None])
    ).selectExpr("*", "1 AS contaminated")
    clean_docs = drop_contaminated(docs, create_df([(None, "Leak")], ITEMS_SCHEMA))
    assert clean_docs.columns == docs.columns
    assert [(row.doc_id, row.contaminated) for row in collect_sorted(clean_docs)] == [
        (2, 1),
        (3, 1),
    ]
    assert_clashing_columns_kept(clean_docs.collect())


def test_empty_tables():
    assert find_contamination(
        make_documents(["a b"]), create_df([], ITEMS_SCHEMA)
    ).collect() == [(0, "a b", 2, [], [], False)]
    assert find_contamination(
        make_documents([]), create_df([(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
