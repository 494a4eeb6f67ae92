"""Helpers for isolating the caller's columns from an operator's intermediate columns."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64

from gleanery.sources.folders import generate_temp_path


def pack_columns(rows: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input columns in the struct ``row`` to avoid name collisions, and add the ``derived`` columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in derived.items())
    )


def unpack_columns(packed_df: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the columns nested by `pack_columns` and append ``output_cols``, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *output_cols
    )


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_id``, write the rows to the shared directory and read them back.

    Every later pass then sees the same rows and ids, even after executor loss, and reads only the columns it
    needs. The id distinguishes duplicate rows, so they too can be distributed across tasks.
    """
    indexed_df = rows.withColumn("row_id", monotonically_increasing_id())
    path = generate_temp_path(rows.sparkSession, "frozen")
    indexed_df.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(indexed_df.schema).parquet(path)


def pack_with_ids(rows: DataFrame, **derived: Column) -> DataFrame:
    """Apply `pack_columns` and add a unique, stable ``row_id``. The ``derived`` columns must be deterministic.

    A direct Parquet scan is not copied: its rows are identified by file path and row index. Any other input goes
    through `materialize_with_row_ids`.
    """
    position = _file_row_position(rows)
    return (
        materialize_with_row_ids(pack_columns(rows, **derived))
        if position is None
        else pack_columns(rows, **derived, row_id=position)
    )


def _file_row_position(rows: DataFrame) -> Column | None:
    if rows._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return None
    try:
        metadata = rows.metadataColumn("_metadata")
        position = struct(
            xxhash64(metadata["file_path"]).alias("file"),
            metadata["row_index"].alias("place"),
        )
        first_rows_df = rows.select(position.alias("position")).filter(
            "position.place = 0"
        )
    except AnalysisException:
        # Formats other than Parquet do not expose a row index.
        return None
    # Positions are not unique if the same file was passed to the reader twice.
    return (
        position
        if first_rows_df.groupBy("position").count().filter("count > 1").isEmpty()
        else None
    )
