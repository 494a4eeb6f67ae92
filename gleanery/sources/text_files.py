"""Read CSV files from a folder or glob. Large files are read in parallel, even if they have multiline fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    expr,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from gleanery.functions.csv_text import (
    csv_fields,
    csv_header,
    has_unclosed_quote,
    missing_to_null,
)
from gleanery.functions.parsing import strict_double, strict_int
from gleanery.operators.tables import prevent_filter_pushdown
from gleanery.sources.folders import scratch_table

_SPLIT_KEYS = ["file_path", "split"]
_SPLIT_WINDOW = "PARTITION BY file_path, split ORDER BY row_id"
_FILE_WINDOW = "PARTITION BY file_path ORDER BY split"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share one header. Without ``types``, infer the schema from all non-missing values.

    With ``types``, return only those columns, resolved by name rather than by position as a Spark schema would be.
    Mismatched headers fail the read; use `assemble_csv_records` for such files. ``multi_line`` allows line breaks
    in quoted fields at the cost of one shuffle. In that mode, an unclosed quoted field fails the read.
    """
    if multi_line:
        df = _read_multi_line(spark, path, list(types or ()))
    else:
        df = spark.read.csv(
            path,
            header=True,
            escape='"',
            enforceSchema=False,
            inferSchema=types is None,
        )
    if types is None:
        return _reinfer_types_with_nulls(df)
    return df.select(
        *(
            missing_to_null(df[name]).try_cast(dtype).alias(name)
            for name, dtype in types.items()
        )
    )


def _read_multi_line(
    spark: SparkSession, path: str, default_columns: list[str]
) -> DataFrame:
    records = scratch_table(assemble_csv_records(read_text(spark.read, path)))
    headers = (
        records.filter("record_no = 0")
        .select(csv_header(records["record"]))
        .distinct()
        .take(2)
    )
    if (
        len(headers) > 1
        or (columns := headers[0][0] if headers else default_columns) is None
    ):
        raise ValueError(
            f"the files in {path} do not share one readable header: {[row[0] for row in headers]}"
        )
    quote_error = raise_error(
        format_string("unclosed quote in line %d of %s", "line_no", "file_path")
    )
    fields = prevent_filter_pushdown(
        coalesce(csv_fields(records["record"]), quote_error)
    ).alias("fields")
    parsed = records.filter("record_no > 0").select(fields)
    return parsed.select(
        *(
            get("fields", columns.index(name)).alias(name)
            for name in dict.fromkeys(columns)
        )
    )


def _reinfer_types_with_nulls(df: DataFrame) -> DataFrame:
    """Re-infer string column types. Spark supports one null marker and reads numeric columns with others as strings."""
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    string_columns = {
        name: missing_to_null(renamed[name])
        for name, dtype in renamed.dtypes
        if dtype == "string"
    }
    if not string_columns:
        return df
    dtypes = renamed.select(
        *map(_infer_narrowest_type, string_columns.values())
    ).first()
    cast_columns = {
        name: text.try_cast(dtype)
        for (name, text), dtype in zip(string_columns.items(), dtypes)
    }
    return renamed.withColumns(cast_columns).toDF(*df.columns)


def _infer_narrowest_type(text: Column) -> Column:
    n_values = nullif(count(text), lit(0))
    bigint_case = when(count(strict_int(text)) == n_values, "bigint")
    return bigint_case.when(count(strict_double(text)) == n_values, "double").otherwise(
        "string"
    )


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as a batch or stream of (file_path, split, line), preserving LF, CRLF and CR line endings."""
    terminated = r"value || '\n'"
    lines = rf"IF(instr(value, '\r') IN (0, length(value)), array({terminated}), split({terminated}, '(?<=\r)(?!\n)'))"
    text = reader.text(path, lineSep="\n")
    return text.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        f"explode({lines}) AS line",
    )


def assemble_csv_records(text: DataFrame) -> DataFrame:
    """Assemble unshuffled lines from `read_text` into complete CSV records: (file_path, line_no, record_no, record).

    ``line_no`` is the 1-based number of a record's first line. ``record_no`` is its 0-based index within the file, or
    null for an empty line. Line breaks inside quotes are preserved. A record with an unclosed quote is truncated to
    its first line, to avoid collecting the rest of the file into one row.

    Whether a split starts inside quotes depends on the preceding splits. Each split is therefore summarized for both
    start states, a prefix scan over the summaries resolves the actual state, and the same scan within each split
    finds the record boundaries.
    """
    line = text["line"]
    lines = scratch_table(
        text.select(
            "*",
            monotonically_increasing_id().alias("row_id"),
            has_unclosed_quote(line).alias("from_outside"),
            has_unclosed_quote(concat(lit('"'), line)).alias("from_inside"),
            line.isin("\n", "\r\n", "\r").alias("is_empty"),
        )
    )
    numbered_lines = (
        _with_quote_parity(
            lines.join(_resolve_split_states(lines), _SPLIT_KEYS), _SPLIT_WINDOW
        )
        .selectExpr(
            "*",
            f"{_build_starts_in_quotes_sql('enters')} AS continues",
            f"{_build_ends_in_quotes_sql('enters')} AS is_continued",
        )
        .selectExpr(
            "*",
            "row_id + line_offset AS line_no",
            f"count_if(NOT continues AND NOT is_empty) OVER ({_SPLIT_WINDOW}) + n_earlier - 1 AS record_no",
        )
    )
    single_line = numbered_lines.filter(
        "NOT continues AND NOT is_continued"
    ).selectExpr(
        "file_path", "IF(is_empty, NULL, record_no) AS record_no", "line_no", "line"
    )
    assembled = (
        numbered_lines.filter(
            "IF(continues, record_no IS DISTINCT FROM unclosed_no, is_continued)"
        )
        .groupBy("file_path", "record_no")
        .agg(
            F.min("line_no"),
            expr(
                "array_join(sort_array(collect_list(struct(line_no, line))).line, '')"
            ),
        )
    )
    return single_line.union(assembled).selectExpr(
        "file_path", "line_no", "record_no", r"rtrim('\r\n', line) AS record"
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``enters``), its line and record offsets, and ``unclosed_no``."""
    states = {"outside": "false", "inside": "true"}
    summaries = (
        _with_quote_parity(lines, _SPLIT_WINDOW)
        .groupBy(*_SPLIT_KEYS)
        .agg(
            expr("count(*) AS n_lines"),
            expr("max(row_id) AS last_id"),
            *(
                expr(
                    f"max_by({_build_ends_in_quotes_sql(states[state])}, row_id) AS from_{state}"
                )
                for state in states
            ),
            *(
                expr(
                    f"count_if(NOT {_build_starts_in_quotes_sql(states[state])} AND NOT is_empty) AS n_{state}"
                )
                for state in states
            ),
        )
    )
    starts_in_quotes = _build_starts_in_quotes_sql("false")
    over_file = "OVER (PARTITION BY file_path)"
    counts = _with_quote_parity(summaries, _FILE_WINDOW).selectExpr(
        "*", f"IF({starts_in_quotes}, n_inside, n_outside) AS n_own"
    )
    return counts.selectExpr(
        *_SPLIT_KEYS,
        f"{starts_in_quotes} AS enters",
        f"sum(n_lines) OVER ({_FILE_WINDOW}) - last_id AS line_offset",
        f"sum(n_own) OVER ({_FILE_WINDOW}) - n_own AS n_earlier",
        f"IF(max_by({_build_ends_in_quotes_sql('false')}, split) {over_file}, sum(n_own) {over_file} - 1, NULL) AS unclosed_no",
    )


def _with_quote_parity(segments: DataFrame, window_spec: str) -> DataFrame:
    """Add the ``is_odd`` and ``reset`` columns required by `_build_starts_in_quotes_sql`.

    ``from_outside`` and ``from_inside`` indicate whether a segment (a line or split) ends inside quotes for each start
    state. A segment preserves, toggles or unconditionally resets the state. Its start state is therefore the state
    after the last reset, inverted if an odd number of toggles followed.
    """
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    parity = segments.selectExpr(
        "*",
        f"count_if(from_outside AND NOT from_inside) {over_preceding} % 2 = 1 AS is_odd",
    )
    reset_sql = "IF(from_outside = from_inside, from_outside != is_odd, NULL)"
    return parity.selectExpr("*", f"last({reset_sql}, true) {over_preceding} AS reset")


def _build_starts_in_quotes_sql(initial_state: str) -> str:
    return f"(nvl(reset, {initial_state}) != is_odd)"


def _build_ends_in_quotes_sql(initial_state: str) -> str:
    return (
        f"IF({_build_starts_in_quotes_sql(initial_state)}, from_inside, from_outside)"
    )
