import os
import re
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from gleanery.llm.jobs import document_token_counts
from gleanery.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    collect_sorted,
    make_documents,
    generate_prose,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import get_data_dir


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_counts(texts: list) -> list[int]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def get_spark_token_counts(texts: list) -> list[int]:
    return [
        row.n_tokens
        for row in collect_sorted(
            count_tokens(make_documents(texts), get_tokenizer_path()).drop("text")
        )
    ]


def test_job_matches_reference_tokenizer(spark):
    ids, texts = zip(
        *query_supplied_tables("SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for doc_id, text, n in zip(ids, texts, get_reference_token_counts(texts))
    ]
    assert (
        collect_sorted(document_token_counts(spark, get_data_dir("sf0.01"))) == expected
    )


def test_handles_contractions_whitespace_and_special_tokens():
    rng = Random(19)
    fragments = [
        *"'''   \n\t\u00a0\u3000\x85\x1cstdmrevlSé9²!🙂\u0301",
        "ll",
        "re",
        "<|endoftext|>",
        "<|end",
        "the",
        "aaa",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(6000)),
    ]
    assert get_spark_token_counts(texts) == get_reference_token_counts(texts)


def test_handles_wide_range_of_unicode_code_points():
    code_points = [
        code_point
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{chr(code_point)}'s " for code_point in code_points[start::200])
        for start in range(200)
    ]
    assert get_spark_token_counts(texts) == get_reference_token_counts(texts)


def test_handles_long_texts_and_pre_tokens():
    rng = Random(20)
    texts = [generate_prose(rng, 500_000), generate_prose(rng, 20_000).replace(" ", "")]
    texts += ["a" * 200_001, " " * 99_999 + "x", "=" * 777]
    assert get_spark_token_counts(texts) == get_reference_token_counts(texts)


@pytest.mark.parametrize(
    "kind", ["[a-z]", "[A-Za-z]+", "[0-9]+", "[-=_*#.]+", r"[^\W\d_a-zA-Z]+"]
)
def test_handles_concatenated_tokens_with_varied_merge_ranks(kind):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    rng = Random(24)
    vocabulary = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    tokens = [token for token in vocabulary if re.fullmatch(kind, token)]
    texts = [
        "".join(rng.choices(tokens, k=n_tokens))
        for n_tokens in (100_000, *range(10, 300))
    ]
    texts += [
        "".join(token * rng.randint(1, 40) for token in rng.choices(tokens, k=30))
        for _ in range(100)
    ]
    assert get_spark_token_counts(texts) == get_reference_token_counts(texts)


def test_handles_duplicate_rows_clashing_columns_and_empty_input():
    rows = count_tokens(
        with_clashing_columns(make_documents(["a b"] * 2, [None, None])),
        get_tokenizer_path(),
    ).collect()
    assert [row.n_tokens for row in rows] == [2, 2]
    assert_clashing_columns_kept(rows)
    assert (get_spark_token_counts([]), get_spark_token_counts([None, ""])) == (
        [],
        [0, 0],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(["a"]), get_tokenizer_path("word_bpe_49k.json"))
