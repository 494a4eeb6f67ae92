"""Parse delivered CSV files, given as (delivery_id, line_no, csv_line) rows, using each file's own header.

Each header is joined to its file's lines, so no file has to fit in a single task, regardless of its size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, get, transform

from gleanery.functions.csv_text import csv_fields, csv_header, missing_to_null
from gleanery.functions.parsing import strict_double, strict_int
from gleanery.operators.keyed import skew_join
from gleanery.sources.folders import checkpoint, scratch_table
from gleanery.sources.store import Replace, Store
from gleanery.sources.tables import get_column_types, read_table, spread
from gleanery.sources.text_files import assemble_csv_records, read_text

RECORD_KEY = ("delivery_id", "line_no")
DATA_TYPES = {
    name: dtype
    for name, dtype in get_column_types("campaign_raw").items()
    if name not in RECORD_KEY
}

_PARSERS_BY_TYPE = {
    "BIGINT": strict_int,
    "DOUBLE": strict_double,
    "STRING": missing_to_null,
}
_IS_RECORD = "line_no > 1 AND csv_line != ''"
_PARSE_ERROR_SQL = """
    CASE WHEN n_columns IS NULL THEN 'no header'
         WHEN size(absent) > 0 THEN concat('no column ', array_join(absent, ', '))
         WHEN is_record AND fields IS NULL THEN concat('unclosed quote in line ', line_no)
         WHEN is_record AND size(fields) > n_columns THEN concat('too many fields in line ', line_no)
    END"""
FIRST_PARSE_ERROR_SQL = "min_by(flaw, line_no) FILTER (WHERE flaw IS NOT NULL)"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery lines from the data directory."""
    return spread(read_table(spark, data_dir, "campaign_lines"))


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files in a folder or glob and convert them with `to_delivery_lines`."""
    return to_delivery_lines(read_text(spark.read, path))


def to_delivery_lines(text: DataFrame) -> DataFrame:
    """Assemble CSV records, including multiline ones, into delivery lines with the file path as ``delivery_id``."""
    records = assemble_csv_records(text).selectExpr(
        "file_path AS delivery_id", "line_no", "record_no", "record AS csv_line"
    )
    return scratch_table(records)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each delivery whose first line can be parsed, with its column names in ``header``.

    The result is materialized so that the planner knows it is small and can join it without shuffling the lines.
    """
    first_lines = lines.filter("line_no = 1").select(
        "delivery_id", csv_header(lines["csv_line"]).alias("header")
    )
    return scratch_table(first_lines.filter("header IS NOT NULL"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, with ``is_record`` and any error (``flaw``) that makes a delivery unreadable."""
    names_by_type = {
        dtype: [name for name in DATA_TYPES if DATA_TYPES[name] == dtype]
        for dtype in _PARSERS_BY_TYPE
    }
    position_sql = "name -> int(array_position(header, name)) - 1"
    header_mappings = extract_headers(lines).selectExpr(
        "delivery_id",
        "size(header) AS n_columns",
        f"array_except(array{tuple(DATA_TYPES)}, header) AS absent",
        *(
            f"transform(array{tuple(names_by_type[dtype])}, {position_sql}) AS {dtype}_positions"
            for dtype in names_by_type
        ),
    )

    # Sixteen separate conversions would generate a method too long for the JVM to compile; three arrays do not.
    def parse_values(dtype: str) -> Column:
        return transform(
            f"{dtype}_positions",
            lambda position: _PARSERS_BY_TYPE[dtype](get("fields", position)),
        )

    tokenized = lines.withColumns(
        {"is_record": expr(_IS_RECORD), "fields": csv_fields(lines["csv_line"])}
    )
    parsed = skew_join(tokenized, header_mappings, ["delivery_id"]).withColumns(
        {f"{dtype}_values": parse_values(dtype) for dtype in names_by_type}
    )
    value_columns = (
        f"get({dtype}_values, {names_by_type[dtype].index(name)}) AS {name}"
        for name, dtype in DATA_TYPES.items()
    )
    return parsed.selectExpr(
        *lines.drop("csv_line").columns,
        *value_columns,
        "is_record",
        f"{_PARSE_ERROR_SQL} AS flaw",
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-null and null values for each delivery and header column."""
    headers = extract_headers(lines)
    records = lines.filter(_IS_RECORD).select(
        "delivery_id", csv_fields(lines["csv_line"]).alias("fields")
    )
    with_column_count = skew_join(
        records,
        headers.selectExpr("delivery_id", "size(header) AS n_columns"),
        ["delivery_id"],
    )
    padded_fields_sql = "IF(size(fields) <= n_columns, concat(fields, array_repeat('', n_columns - size(fields))), NULL)"
    cells = with_column_count.selectExpr(
        "delivery_id", f"posexplode({padded_fields_sql}) AS (position, text)"
    )
    # Most columns have low cardinality, so check the type of each distinct value only once.
    value_counts = cells.groupBy(
        "delivery_id", "position", missing_to_null(cells["text"]).alias("text")
    ).count()
    text = value_counts["text"]
    column_stats = value_counts.groupBy("delivery_id", "position").agg(
        expr("sum(IF(text IS NULL, 0, count)) AS n_values"),
        expr("sum(IF(text IS NULL, count, 0)) AS n_nulls"),
        (count(strict_int(text)) == count(text)).alias("all_integers"),
        (count(strict_double(text)) == count(text)).alias("all_numbers"),
    )
    columns = headers.selectExpr(
        "delivery_id", "posexplode(header) AS (position, column_name)"
    )
    inferred_type_sql = "CASE WHEN n_values = 0 THEN 'empty' WHEN all_integers THEN 'bigint' WHEN all_numbers THEN 'double' END"
    return (
        columns.join(column_stats, ["delivery_id", "position"], "left")
        .fillna(0, ["n_values", "n_nulls"])
        .selectExpr(
            "delivery_id",
            "position + 1 AS column_no",
            "column_name",
            f"coalesce({inferred_type_sql}, 'string') AS inferred_type",
            "n_values",
            "n_nulls",
        )
    )


def read_campaign_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read the deliveries into one typed table, recording those that fail to parse in ``unreadable_deliveries``."""
    parsed = checkpoint(parse_lines(read_lines(spark, data_dir)))
    parse_errors = (
        parsed.filter("flaw IS NOT NULL")
        .groupBy("delivery_id")
        .agg(expr(f"{FIRST_PARSE_ERROR_SQL} AS reason"))
    )
    unreadable = (
        Store(spark, target)
        .commit({"unreadable_deliveries": Replace(parse_errors)})
        .read("unreadable_deliveries")
    )
    return skew_join(
        parsed.filter("is_record"), unreadable, ["delivery_id"], "left_anti"
    ).select(*RECORD_KEY, *DATA_TYPES)


def infer_campaign_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's schema from all of its values to detect schema drift."""
    return profile_columns(read_lines(spark, data_dir))
