from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from gleanery.llm.jobs import JOBS
from gleanery.sources.folders import scratch_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    generate_prose,
    with_clashing_columns,
)
from tests.support import create_df

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "pages": "page_id BIGINT, url STRING",
}


def write_corpus_tables(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        create_df(tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = Random(24)
    benchmark_text = generate_prose(rng, 20)
    original = generate_prose(rng, 5000)
    # "snarglewort" is a synthetic insult.
    texts = {
        n: generate_prose(rng, 60) + ("" if n % 4 else " you snarglewort")
        for n in range(240)
    }
    texts |= {
        300: original,
        301: original,
        302: original + " fin",
        310: f"{generate_prose(rng, 80)} {benchmark_text}",
    }
    texts |= {320: None, 321: ""}
    rows = [
        (n, text, rng.choice(["en", None]), (None, "a", "b")[n % 3], None)
        for n, text in texts.items()
    ]
    rows += [rows[1], (None, generate_prose(rng, 60), None, "a", None)]
    data_dir = write_corpus_tables(
        tmp_path,
        labels=[(n, int(n % 4 == 0)) for n in range(200)],
        benchmark=[(1, benchmark_text)],
    )

    docs = input_df = with_clashing_columns(
        create_df(rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "'mine' AS size", "'mine' AS toxicity")
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
        assert docs.dtypes[: -3 if name == "sharding" else None] == input_df.dtypes

    removed = [before - after for before, after in zip(id_counts, id_counts[1:4])]
    assert removed == [
        Counter(range(0, 240, 4)),
        Counter([1, 301, 302, 321]),
        Counter([310]),
    ]
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and max(id_counts[4].values()) == 2
        and id_counts[5] == id_counts[4]
    )
    result = docs.collect()
    assert len({(row.shard, row.slot) for row in result}) == len(result)
    assert all(
        row.text == texts[row.doc_id] and row.size == "mine"
        for row in result
        if row.doc_id is not None
    )
    assert_clashing_columns_kept(result)


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_stages_process_long_texts_without_truncation(spark, tmp_path):
    rng = Random(39)
    prefix = generate_prose(rng, 60_000)
    benchmark_text = generate_prose(rng, 4000)
    clean_text = f"{prefix} {generate_prose(rng, 90_000)}"
    rows = [
        (n, text, "en", "a", None)
        for n, text in enumerate(
            [f"{prefix} {benchmark_text}", clean_text, clean_text, "short and clean"]
        )
    ]
    data_dir = write_corpus_tables(tmp_path, benchmark=[(1, benchmark_text)])
    docs = create_df(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'stale' AS shard", "'stale' AS slot"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, data_dir))
    assert {(row.doc_id, row.text) for row in docs.collect()} == {
        (1, clean_text),
        (3, "short and clean"),
    }
    assert docs.dtypes[5:] == [
        ("curve_index", "bigint"),
        ("shard", "int"),
        ("slot", "bigint"),
    ]
