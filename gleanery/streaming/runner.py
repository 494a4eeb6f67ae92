"""Shared streaming utilities: file sources, deduplication and exactly-once commits."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from gleanery.sources.store import Change, Store, Upsert

# Keyword arguments for `DataStreamWriter.trigger`. `AVAILABLE_NOW` processes all available data and stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a stream."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def commit_batches(
    stream: DataFrame,
    target: str,
    job: str,
    build_changes: Callable[[DataFrame, Store], Mapping[str, Change]],
    trigger: Trigger,
    initial_tables: Mapping[str, DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes to the store at ``target`` exactly once.

    Each commit records its batch ID, so batches that Spark replays after a restart are not applied again.
    The query's checkpoint is kept inside the store because neither is valid without the other.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(stream.sparkSession, target, initial_tables)
        if batch_id > store.progress.get(job, -1):
            store.commit(build_changes(batch, store), {job: batch_id})
        else:
            # Stateful operators only save their state when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{target}/_streams/{job}"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def upsert_batches(
    stream: DataFrame, target: str, table: str, keys: Sequence[str], trigger: Trigger
) -> StreamingQuery:
    """Materialize a streaming aggregation by upserting only the groups updated in each micro-batch."""
    return commit_batches(
        stream, target, table, lambda batch, _: {table: Upsert(batch, keys)}, trigger
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, from the first micro-batch that contains it. State never expires.

    Spark's streaming deduplication would shuffle every duplicate, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(batch.num_rows)}
            )
            first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
