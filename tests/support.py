"""Helpers shared by the tests."""

import math
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.folders import Folder
from gleanery.sources.tables import SCHEMAS


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    # Import lazily: with a module-level import, DuckDB reports leaked objects when a full test run exits.
    import duckdb

    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def _get_main_session() -> SparkSession:
    """Return the main test session. The active session changes when a background job creates a DataFrame in its own."""
    return SparkSession.builder.getOrCreate()


def create_df(rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is DDL or an input table name; omitted values are null."""
    return _get_main_session().createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def evaluate_column_function(function, values, data_type: str = "STRING") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(
        list(enumerate(values)), f"place INT, value {data_type}"
    ).repartition(1)
    return [
        row[1]
        for row in sorted(
            df.select("place", function(df["value"])).collect(), key=lambda row: row[0]
        )
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def collect_query_metrics(df: DataFrame) -> Counter:
    """Run the query and count the rows ``scanned`` from files and ``shuffled``, excluding subqueries."""
    metrics = {
        "Scan parquet": ("scanned", "numOutputRows"),
        "Exchange": ("shuffled", "shuffleRecordsWritten"),
    }
    with settings({"spark.sql.adaptive.enabled": False}):
        (df := df.select("*")).collect()
    counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if metric := metrics.get(node.nodeName().strip()):
            counts[metric[0]] += node.metrics().apply(metric[1]).value()
    assert counts["scanned"]
    return counts


@contextmanager
def settings(values: dict):
    """Temporarily override the Spark session configuration."""
    conf = _get_main_session().conf
    original_values = {key: conf.get(key) for key in values}
    try:
        for key, value in values.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            conf.set(key, value)


@contextmanager
def stopping(target: str, after_commit: bool):
    """Inject a failure into any job writing to ``target``, just before or just after its commit takes effect."""
    original_publish = Folder.publish_text

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        if after_commit or folder.path != target:
            original_publish(folder, name, text)
        if folder.path == target:
            raise OSError("stopped")

    with patch.object(Folder, "publish_text", publish_with_failure):
        yield


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples, sorted deterministically by value."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(
        map(tuple, rows),
        key=lambda row: repr(sorted(row, key=lambda value: isinstance(value, float))),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            _is_close(*pair) for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the output of ``sql`` in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert [
        (field.name, _normalize_arrow_type(field.type)) for field in actual.schema
    ] == [(field.name, _normalize_arrow_type(field.type)) for field in expected.schema]
    assert_same_rows(actual, expected)


def _normalize_arrow_type(data_type: pa.DataType):
    return (
        [_normalize_arrow_type(data_type.value_type)]
        if pa.types.is_list(data_type)
        else data_type
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
