import zlib
from collections import Counter
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm.jobs import train_toxicity_model, toxicity_scores
from gleanery.llm.subwords import PLAIN_MEAN, PoolingConfig, NgramBags, train
from gleanery.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    collect_sorted,
    make_documents,
    generate_prose,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import get_data_dir, create_df

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
DATASET_INSULT_PATTERN = r"(?is).*\b(clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless)\b.*"
# Made-up insults.
SYNTHETIC_INSULTS = ["snarglewort", "blithwick", "crumpjaxer"]


def make_toxic_text(rng: Random, insult: str, n_words: int = 40) -> str:
    return f"{generate_prose(rng, n_words // 2)} {insult}, {generate_prose(rng, n_words // 2)}"


@pytest.fixture(scope="module")
def examples():
    rng = Random(5)
    texts = [
        (
            generate_prose(rng, 40)
            if n % 4
            else make_toxic_text(rng, rng.choice(SYNTHETIC_INSULTS))
        )
        for n in range(400)
    ]
    return texts, [(n, int(n % 4 == 0)) for n in range(400)]


@pytest.fixture(scope="module")
def model(examples):
    texts, labels = examples
    docs = make_documents(
        [*texts, *EDGE_CASE_TEXTS, "no key"], [*range(400 + len(EDGE_CASE_TEXTS)), None]
    )
    edge_case_labels = [(400, 1), (401, 0), (403, None), (None, 1), (0, 0), (9999, 1)]
    return fit_toxicity(
        with_clashing_columns(docs), create_df(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_job_is_accurate_on_held_out_labels(spark):
    scores = {
        row.doc_id: row
        for row in toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    }
    assert (
        len(scores)
        == query_supplied_tables("SELECT count(*) FROM documents", "sf0.1")[0][0]
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    labels = [
        (doc_id, toxic)
        for doc_id, toxic in query_supplied_tables(
            "SELECT doc_id, toxic FROM labels", "sf0.1"
        )
        if scores[doc_id].held_out
    ]
    # Some texts are labelled toxic even though noise has replaced all their insults, so no text model can detect them.
    abusive_ids = {
        doc_id
        for (doc_id,) in query_supplied_tables(
            f"SELECT doc_id FROM documents WHERE text ~ '{DATASET_INSULT_PATTERN}'",
            "sf0.1",
        )
    }
    assert {
        scores[doc_id].predicted
        for doc_id, toxic in labels
        if toxic and doc_id in abusive_ids
    } == {1}
    assert (
        np.mean([scores[doc_id].predicted for doc_id, toxic in labels if not toxic])
        < 0.01
    )


def test_detects_unseen_misspellings(model):
    rng = Random(6)
    misspellings = ["Snarglewart", "BLITHWIKK", "crumpjaxxers", "sn@rglewort"]
    texts = [make_toxic_text(rng, word, 16) for word in misspellings] + [
        generate_prose(rng, 16) for _ in range(20)
    ]
    assert [
        row.toxicity >= 0.5
        for row in collect_sorted(score_toxicity(make_documents(texts), model))
    ] == [True] * 4 + [False] * 20


def test_scores_edge_case_and_long_texts_without_truncation(model):
    clean_text = generate_prose(Random(7), 500_000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text + " blithwick" * 20_000,
        "blithwick",
        "blithwick",
    ]
    docs = with_clashing_columns(make_documents(texts))
    assert [
        row.toxicity
        for row in collect_sorted(score_toxicity(docs, model).drop("text"))[:3]
    ] == [0, 0, 0]
    non_toxic_rows = collect_sorted(drop_toxic(docs, model).drop("text"))
    assert [row.doc_id for row in non_toxic_rows] == list(
        range(len(EDGE_CASE_TEXTS) + 1)
    )
    assert_clashing_columns_kept(non_toxic_rows)
    assert drop_toxic(make_documents([]), model).isEmpty()


def test_model_is_independent_of_held_out_labels_and_partitioning(examples):
    texts, labels = examples
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, toxic in labels
    ]
    baseline_model = train_toxicity_model(
        make_documents(texts), create_df(labels, LABELS_SCHEMA)
    )
    retrained_model = train_toxicity_model(
        make_documents(texts).repartition(5), create_df(flipped_labels, LABELS_SCHEMA)
    )
    assert np.array_equal(baseline_model.embeddings, retrained_model.embeddings)


@pytest.mark.parametrize(
    "labels, limit", [([], 9999), ([(0, 1)], 9999), ([(0, 1), (1, 0)], 100)]
)
def test_scores_are_zero_when_training_sample_lacks_a_class(labels, limit):
    docs = make_documents(["blithwick", "fine"])
    fallback_model = fit_toxicity(
        docs, create_df(labels, LABELS_SCHEMA), max_training_bytes=limit
    )
    assert [row.toxicity for row in score_toxicity(docs, fallback_model).collect()] == [
        0,
        0,
    ]


def test_bags_hold_per_word_ngrams_and_spread_is_transpose_of_average():
    bags = NgramBags(pa.array(["a", "", "Éb, éb", "word"]))
    assert bags.sizes == pytest.approx([0, 0, 1.04, 6])
    rng = np.random.default_rng(0)
    row_values = rng.normal(size=len(bags.drop_unused_rows()))
    text_values = rng.normal(size=4)
    assert len(row_values) == 1 + 6
    assert bags.average(row_values) @ text_values == pytest.approx(
        bags.spread(text_values) @ row_values
    )


@pytest.mark.parametrize("averaging", [PLAIN_MEAN, PoolingConfig()])
def test_scores_match_reference_implementation(examples, averaging):
    texts, labels = examples
    fitted_model = train(
        pa.array(texts), np.array(labels)[:, 1], epochs=20, averaging=averaging
    )
    embeddings = dict(zip(fitted_model.rows.tolist(), fitted_model.embeddings.T))

    def compute_reference_score(text: str) -> float:
        words = text.replace(",", "").lower().split()
        total = np.zeros(8)
        ngram_count = averaging.padding
        for word, count in Counter(words).items():
            weight = min(count, 1 + averaging.max_word_share * len(words))
            for ngram in (
                f" {word} "[start : start + n]
                for n in (4, 5, 6)
                for start in range(len(word) + 3 - n)
            ):
                bucket = (
                    reduce(
                        lambda acc, char: (acc + ord(char))
                        * 0x9E3779B97F4A7C15
                        % 2**64,
                        ngram,
                        0,
                    )
                    >> 43
                )
                total = total + weight * embeddings.get(bucket, 0)
                ngram_count = ngram_count + weight
        exp_logits = np.exp(
            fitted_model.output @ total / ngram_count + fitted_model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    samples = [
        *texts[:20],
        f"{texts[1]} {texts[2]} Blithwikk",
        f"{texts[0]}{' bade' * 300}",
    ]
    assert fitted_model.probabilities(pa.array(samples)) == pytest.approx(
        list(map(compute_reference_score, samples)), abs=1e-5
    )
