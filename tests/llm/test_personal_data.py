"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from gleanery.llm.jobs import personal_data_spans
from gleanery.llm.personal_data import find_personal_data, fit_span_model
from gleanery.llm.personal_kinds import PII_KINDS
from gleanery.llm.spans import redact
from gleanery.llm.weak_labels import estimate_reliabilities
from tests.llm.plain_personal_data import (
    extract_digits,
    passes_luhn,
    reference_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    collect_sorted,
    make_documents,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_final_plan

REDACTED = {
    "Write to ann [at] gmail [dot] com today": "Write to [masked_email] today",
    "call me on (555) 010-4477.": "call me on [local_phone].",
    "Tel: 044 555 01 02": "Tel: [local_phone]",
    "IBAN CH93 0076 2011 6238 5295 7, thanks": "IBAN [iban], thanks",
    "SSN 123-45-6789": "SSN [national_id]",
    "born 12.03.1984 in a village": "born [birth_date] in a village",
    "lives at 12 Maple Street now": "lives at [address] now",
    "wohnt in der Lindenstrasse 4a": "wohnt in der [address]",
    "ask Dr. Quorra Zelmont or Maria Fentwick": "ask Dr. [person] or [person]",
    "🙂 a.b@c.test, +1 (555) 010-4477 🙂 4111 1111 1111 1111": "🙂 [email], [phone] 🙂 [card]",
    "mail 10.0.0.1@host.test": "mail [email]",
}
NON_PII_TEXTS = [
    "under the General Public License, version 3.",
    "order 4111 1111 1111 1112 has left",
    "the number 4111111111111112 and 999.1.2.3",
    "invoice 555-010-4477 of 12.03.2020, pages 120 130 140",
    "the Velvet Harbour opened on 2020-01-31 with Chapter 12",
    "ticket CH00 0076 2011 6238 5295 7",
]
REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    return fit_span_model(make_documents([*REDACTED, *NON_PII_TEXTS] * 5))


def detect_certain_spans(texts: list, model) -> list[list[tuple]]:
    rows = collect_sorted(find_personal_data(make_documents(texts), model).drop("text"))
    return [[span[:3] for span in row.spans if span.is_certain] for row in rows]


def test_job_matches_reference_patterns_without_false_positives(spark):
    result = personal_data_spans(spark, get_data_dir("sf0.01"))
    documents = query_supplied_tables(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    for row, (doc_id, text) in zip(collect_sorted(result), documents, strict=True):
        spans = plain_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_PATTERNS
        ]
        assert row == (
            doc_id,
            *counts,
            sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )
    assert not re.search("Python|Exchange", get_final_plan(result))


def test_certain_spans_match_reference_patterns_on_random_texts(model):
    rng = Random(17)
    fragments = [
        *"@.. -+()_é🙂\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "0",
        "007",
        "255",
        "256",
        "1.2.",
        "+41",
        "4111111111111111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=60)) for _ in range(1500)),
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(
        REFERENCE_PII_PATTERNS
    )
    assert detect_certain_spans(texts, model) == expected


def test_handles_long_character_runs_and_many_spans(model):
    texts = [
        "a" * 300_000 + " @ 1 (at)",
        "1 " * 150_000,
        "7" * 300_000,
        "a@" + "b." * 100_000,
        "é a@b.c " * 20_000,
    ]
    email_spans = [("email", start, start + 5) for start in range(2, 160_000, 8)]
    assert detect_certain_spans(texts, model) == [
        [],
        [],
        [],
        [("email", 0, 200_001)],
        email_spans,
    ]


def test_weak_supervision_detects_pii_and_ignores_lookalikes(model):
    expected = REDACTED | {text: text for text in [*NON_PII_TEXTS, None, ""]}
    spans_df = find_personal_data(
        with_clashing_columns(
            make_documents([*expected] * 2, [None] * 2 * len(expected))
        ),
        model,
    )
    rows = spans_df.withColumn("redacted", redact(col("text"), col("spans"))).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.text: row.redacted for row in rows} == expected
    )
    assert_clashing_columns_kept(rows)


def test_model_fitted_on_empty_table_detects_certain_spans():
    empty_model = fit_span_model(make_documents([]))
    assert find_personal_data(make_documents([]), empty_model).isEmpty()
    assert detect_certain_spans(["to a@b.test"], empty_model) == [[("email", 3, 11)]]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(18)
    true_labels = rng.choice([-1, 1], 30_000, p=[0.7, 0.3])
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    is_correct = rng.random((30_000, 4)) < accuracies
    has_vote = rng.random((30_000, 4)) < 0.8
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    posterior, reliabilities = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert reliabilities[:, 1, 2] / 0.8 == pytest.approx(accuracies, abs=0.03)
    assert (
        np.mean((posterior[pattern_indices] > 0.5) == (true_labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.03
    )


def test_detects_pii_values_that_occur_once_in_corpus():
    kind_by_prefix = {
        "write to bo [at] post [dot] org": "masked_email",
        "phone me on (555) 010-9021": "local_phone",
        "IBAN DE89 3704 0044 0532 0130 00": "iban",
        "SSN 321-54-9876": "national_id",
        "born 03.11.1972": "birth_date",
        "lives at 7 Cedar Road": "address",
    }
    corpus = [
        text
        for (text,) in query_supplied_tables(
            "SELECT text FROM documents ORDER BY doc_id"
        )
    ]
    pii_texts = [f"{prefix}, {text}" for prefix, text in zip(kind_by_prefix, corpus)]
    rows = collect_sorted(
        find_personal_data(
            make_documents(pii_texts),
            fit_span_model(make_documents(pii_texts + corpus)),
        )
    )
    detected = [
        [(span.kind, span.end) for span in row.spans if span.start < len(prefix)]
        for row, prefix in zip(rows, kind_by_prefix)
    ]
    assert detected == [
        [(kind, len(prefix))] for prefix, kind in kind_by_prefix.items()
    ]


def test_spans_and_probabilities_match_reference_model_on_random_texts():
    rng = Random(19)
    phrases = [*REDACTED, *NON_PII_TEXTS]
    fragments = (
        3 * [*REDACTED] + phrases + [phrase.partition(" ")[2] for phrase in phrases]
    )
    separators = [
        " ",
        ", ",
        "\n",
        ": ",
        "_",
        "",
        " and so on, and so forth, for a while; ",
    ]
    texts = [
        "".join(
            fragment + rng.choice(separators)
            for fragment in rng.choices(fragments, k=4)
        )
        for _ in range(300)
    ]
    expected = reference_personal_data(texts)
    assert {span[0] for spans in expected for span in spans} == {
        kind.name for kind in PII_KINDS
    }
    rows = collect_sorted(
        find_personal_data(make_documents(texts), fit_span_model(make_documents(texts)))
    )
    for row, spans in zip(rows, expected, strict=True):
        assert [span[:4] for span in row.spans] == [span[:4] for span in spans]
        assert [span.probability for span in row.spans] == pytest.approx(
            [span[4] for span in spans], abs=1e-4
        )
