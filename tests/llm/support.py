"""Shared test data and helpers for the corpus operators. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tests.support import get_data_dir, connect_duckdb, create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÄÖ Ünï 東京 🙂 x\u00a0y",
    "a\x00b \x1c c\u2028d",
    "Tab\tand\r\nLine END ",
]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row row_id _range _group _salt _key_hash _rank stratum lot weight expected offset before col place axis_0 tie_0 "
    "found identity first label fit suffix fold n entropy proposals fingerprint dimension vector a.b"
).split()


def make_documents(texts, ids=None) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame, numbered from 0 unless `ids` is given."""
    return create_df(
        list(zip(ids or range(len(texts)), texts)), "doc_id BIGINT, text STRING"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add `CLASHING_COLUMNS`, each set to its own name, and a map column, which Spark cannot hash or sort."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_COLUMNS),
        expr("map('k', 1) AS extras")
    )


def assert_clashing_columns_kept(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    assert all(row["extras"] == {"k": 1} for row in rows)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def generate_prose(rng: Random, n_words: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def query_supplied_tables(sql: str, scale: str = "sf0.01") -> list[tuple]:
    """Run a DuckDB query against the supplied tables and return its rows."""
    return connect_duckdb(get_data_dir(scale)).sql(sql).fetchall()
