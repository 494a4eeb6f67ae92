"""Backfill a streaming job from existing tables in micro-batches, and resume it as new data arrives."""

from collections.abc import Callable, Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.keyed import skew_join
from gleanery.sources.folders import Folder, generate_temp_path, scratch_table
from gleanery.sources.store import Store
from gleanery.sources.tables import SCHEMAS, read_source_table, spread, get_table_path
from gleanery.streaming.runner import (
    AVAILABLE_NOW,
    create_file_stream_reader,
    read_file_stream,
)

BATCH_BYTES = 64 << 30

_MIN_SLICES = 3
# Numeric SQL expression giving each table's arrival order. Rows with equal values always share a batch.
_ARRIVAL_ORDER_BY_TABLE = {
    "crawl_requests": "unix_date(date(issued_at))",
    "fetched_pages": "unix_date(date(fetched_at))",
    "raw_listings": "unix_date(date_scraped)",
    "raw_prices": "unix_date(date)",
    "campaign_lines": "delivery_id",
}
# These tables are expensive to parse, so each batch should be written as one file per core.
_EXPENSIVE_TABLES = ("fetched_pages", "campaign_lines")
# A file overwritten at the same path counts as new input.
_FILE_VERSION = {
    "_file": "concat_ws(' ', _metadata.file_path, _metadata.file_size)",
    "_changed_at": "unix_millis(_metadata.file_modification_time)",
}


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: str,
    start_fn: Callable[..., StreamingQuery],
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
    parsed_pages: str = "true",
) -> Store:
    """Stream tables from the data directory through ``start_fn(*streams, target, trigger=...)`` and return its store.

    Each batch has about ``batch_bytes`` of input. A rerun resumes where the previous run stopped and commits nothing
    if there is no new input. There are two ``feed`` modes, and a job must always use the same one for a given target:

    - ``in_place`` reads the source files directly, oldest first, without copying. A batch consists of whole files,
      which must be immutable once written.
    - ``slices`` stages new files under the target, partitioned by row arrival time into three or more batches.
      It suits single-file or unordered tables. HTML is copied only for pages matching the SQL predicate
      ``parsed_pages``; for other pages, non-null HTML is replaced with an empty string.
    """
    if feed not in ("slices", "in_place"):
        raise ValueError(f"feed is slices or in_place, not {feed!r}")
    target = target or generate_temp_path(spark, "tables")
    root = Folder(spark, target)
    if root.holds(f"_streams/{job}") and root.holds(f"_feeds/{job}") != (
        feed == "slices"
    ):
        raise ValueError(f"{job} has run on {target} with another feed than {feed}")
    if feed == "in_place":
        streams = [
            _stream_table_in_place(spark, data_dir, table, batch_bytes)
            for table in tables
        ]
        start_fn(*streams, target, trigger=AVAILABLE_NOW).awaitTermination()
        return Store(spark, target)

    staging_areas = [
        _SliceStagingArea(spark, f"{target}/_feeds/{job}/{table}", table)
        for table in tables
    ]
    for area in staging_areas:
        area.stage(data_dir, batch_bytes, parsed_pages)
    query = start_fn(
        *(area.stream() for area in staging_areas),
        target,
        trigger={"processingTime": "0 seconds"},
    )
    try:
        query.processAllAvailable()
        while sum(area.land_next() for area in staging_areas):
            query.processAllAvailable()
    finally:
        query.stop()
    return Store(spark, target)


def _stream_table_in_place(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int
) -> DataFrame:
    # Spark's file stream source needs a directory or glob, so use a one-element glob for a single-file table.
    pattern = (
        table
        if Folder(spark, get_table_path(data_dir, table)).holds_folder(".")
        else f"{{{table}}}"
    )
    reader = (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    return reader.parquet(get_table_path(data_dir, pattern))


class _SliceStagingArea:
    """A staging area that moves slices from ``staged/<number>`` to ``landed``. Each step is one atomic rename."""

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._table = table
        for subfolder in ("staged", "landed"):
            self._folder.make(subfolder)

    def stream(self) -> DataFrame:
        return read_file_stream(
            self._spark, f"{self._folder.path}/landed", SCHEMAS[self._table]
        )

    def stage(self, data_dir: str, batch_bytes: int, parsed_pages: str) -> None:
        """Partition the table's new files into slices and stage them atomically with the ``inputs`` file manifest."""
        folder = self._folder
        arrival_sql = _ARRIVAL_ORDER_BY_TABLE[self._table]
        n_staged = len(self._folder.names("staged"))
        version_columns = {name: expr(sql) for name, sql in _FILE_VERSION.items()}
        # List the files first, so the manifest cannot include a file that arrived too late to be read.
        files = self._spark.read.load(
            get_table_path(data_dir, self._table), "binaryFile"
        )
        files = files.withColumns(version_columns).select(*version_columns, "length")
        df = read_source_table(self._spark, data_dir, self._table).withColumns(
            version_columns
        )
        if n_staged:
            staged_files = self._spark.read.schema(files.schema).parquet(
                f"{folder.path}/staged/*/inputs"
            )
            files = scratch_table(
                files.join(staged_files, list(version_columns), "left_anti")
            )
        n_bytes, min_mtime = files.selectExpr("sum(length)", "min(_changed_at)").first()
        if not n_bytes:
            return
        if n_staged:
            df = skew_join(
                df.filter(f"_changed_at >= {min_mtime}"),
                files,
                list(version_columns),
                "left_semi",
            )
        n_batches = max(_MIN_SLICES, ceil(n_bytes / batch_bytes))
        quantiles = [index / n_batches for index in range(1, n_batches + 1)]
        bounds = df.agg(
            percentile_approx(expr(arrival_sql), quantiles, 40 * n_batches)
        ).first()[0] or [0]
        batch_sql = f"size(filter(array({', '.join(map(str, bounds[:-1]))}), top -> {arrival_sql} > top)) AS batch"
        if "html" in df.columns:
            df = df.withColumn("html", expr(f"IF({parsed_pages}, html, left(html, 0))"))
        df = df.drop(*version_columns)
        temp_dir = f"draft-{uuid4().hex}"
        df = spread(df) if self._table in _EXPENSIVE_TABLES else df
        df.selectExpr("*", batch_sql).write.partitionBy("batch").parquet(
            f"{folder.path}/{temp_dir}"
        )
        files.write.parquet(f"{folder.path}/{temp_dir}/inputs")
        folder.rename(temp_dir, f"staged/{n_staged:08d}")

    def land_next(self) -> bool:
        """Move the oldest pending slice into the stream's input folder. Return False if none remain."""
        for run_dir in self._folder.names("staged"):
            names = self._folder.names(f"staged/{run_dir}")
            if pending := [
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ]:
                self._folder.rename(
                    f"staged/{run_dir}/batch={min(pending)}",
                    f"landed/{run_dir}-{min(pending)}",
                )
                return True
        return False
