"""Commit multiple file-based Spark tables atomically.

Spark cannot commit two file tables at once, and overwriting a table leaves nothing to read if the job fails.
Every write therefore goes to a new folder ``<root>/<table>/<version>-<token>``, and a small numbered manifest in
``<root>/_commits`` then lists the folders that make up each table. Readers see all of a commit or none of it.
A store supports one writer at a time and never deletes data; see `Store.unused_folders`.
"""

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import create_empty_table, union_sources
from gleanery.sources.folders import Folder, generate_temp_path

# These options make strings round-trip exactly and write missing JSON values as explicit nulls.
_CSV = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"encoding": "UTF-8", "ignoreNullFields": False},
}
# A null sentinel that never occurs in the data distinguishes a quoted empty string from an empty field.
_READ_OPTIONS = {
    "csv": {**_CSV, "multiLine": True, "nullValue": chr(0xFFFF), "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Replace:
    """Overwrite the whole table with ``rows``."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table. If the table was previously upserted, their keys must be new.

    Schemas are merged: a column missing from either the existing or the new rows is filled with nulls.
    """

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing all existing rows with the same keys. Keys must not be null.

    Existing rows whose keys are in ``withdrawn`` are deleted, whether or not new rows replace them.
    """

    rows: DataFrame
    keys: Sequence[str]
    withdrawn: DataFrame | None = None
    partition_by: Sequence[str] = ()


Change = Replace | Append | Upsert


class Store:
    """The tables under ``root``, as of the latest commit. ``root`` defaults to a new shared temporary folder.

    ``initial`` provides seed rows per table. They are copied in by the first commit that changes their table
    and ignored afterwards, so a job can be rerun with the same arguments. Appends and upserts write only their
    own rows. A table is compacted once it has ``max_folders`` folders: an upserted table is rewritten in full,
    while an append-only table has only its newest folders merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        initial: Mapping[str, DataFrame | None] | None = None,
        max_folders: int = 32,
    ):
        self.spark = spark
        self.root = root or generate_temp_path(spark, "tables")
        self._initial = {
            name: df for name, df in (initial or {}).items() if df is not None
        }
        self._max_folders = max_folders
        self._folder = Folder(spark, self.root)
        self.version = self._last_version()
        self._state = {"tables": {}, "started": [], "progress": {}}
        if self.version:
            self._state = json.loads(
                self._folder.read_text(_get_commit_path(self.version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"] or table in self._initial

    @property
    def progress(self) -> dict:
        """Progress metadata that jobs saved with their commits, such as the last completed day or batch."""
        return dict(self._state["progress"])

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, oldest first, for readers outside Spark."""
        return [f"{self.root}/{folder}" for folder in self._entry(table)["folders"]]

    def keys(self, table: str) -> tuple[str, ...]:
        """Return a table's upsert key columns, or an empty tuple if it was never upserted."""
        return tuple(self._entry(table)["keys"])

    def read(self, table: str, or_empty: str | None = None) -> DataFrame:
        """Read a table's current snapshot. If a schema is given as ``or_empty``, a missing table reads as empty."""
        if table not in self:
            if or_empty is None:
                raise KeyError(f"{self.root} has no table {table!r}")
            return create_empty_table(self.spark, or_empty)
        layers = self._pending(table) + [
            self._load(table, folder) for folder in self.folders(table)
        ]
        if not self.keys(table):
            return union_sources(*layers)
        return (
            _merge_layers_by_key(layers, self.keys(table))
            .filter("_withdrawn IS NULL")
            .drop("_withdrawn")
        )

    def commit(
        self,
        changes: Mapping[str, Change],
        progress: Mapping[str, object] | None = None,
    ) -> "Store":
        """Write the changes in parallel, then publish them atomically along with ``progress``."""
        tables, writes = dict(self._state["tables"]), {}
        for table, change in changes.items():
            retained, keys, parts = self._plan(table, change)
            added = {
                f"{table}/{self.version + 1:08d}-{uuid4().hex[:12]}": part
                for part in parts
            }
            writes |= added
            schema = change.rows.schema.jsonValue()
            if table in tables and not isinstance(change, Replace):
                existing_fields = tables[table]["schema"]["fields"]
                schema["fields"] += [
                    field
                    for field in existing_fields
                    if field["name"] not in change.rows.columns
                ]
            tables[table] = {
                "folders": [*retained, *added],
                "keys": keys,
                "format": parts[0].format,
                "schema": schema,
            }
        with ThreadPoolExecutor() as pool:
            # Wrap each write separately so it gets its own copy of the job properties, which Spark mutates as it runs.
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), *job)
                for job in writes.items()
            ]
        for future in futures:
            future.result()
        state = {
            "tables": tables,
            "started": sorted(
                {*self._state["started"], *(self._initial.keys() & changes.keys())}
            ),
            "progress": {**self.progress, **(progress or {})},
        }
        self._folder.publish_text(_get_commit_path(self.version + 1), json.dumps(state))
        self.version, self._state = self.version + 1, state
        return self

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which a retention job may delete while nothing reads or writes."""
        return [
            f"{self.root}/{table}/{name}"
            for table, entry in self._state["tables"].items()
            for name in self._folder.names(table)
            if f"{table}/{name}" not in entry["folders"]
        ]

    def _entry(self, table: str) -> dict:
        return self._state["tables"].get(
            table, {"folders": [], "keys": [], "format": "parquet"}
        )

    def _pending(self, table: str) -> list[DataFrame]:
        return (
            [self._initial[table]]
            if table in self._initial and table not in self._state["started"]
            else []
        )

    def _load(self, table: str, folder: str) -> DataFrame:
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        options = _READ_OPTIONS.get(entry["format"], {})
        if entry["keys"]:
            schema.add("_withdrawn", "boolean")
        return self.spark.read.load(folder, entry["format"], schema, **options)

    def _plan(
        self, table: str, change: Change
    ) -> tuple[list[str], list[str], list[Replace]]:
        """Return the folders to retain, the table's key columns, and the parts to write after those folders."""
        if isinstance(change, Replace):
            return [], [], [change]
        entry = self._entry(table)
        pending = self._pending(table)
        keys, df, partition_by = entry["keys"], change.rows, ()
        if isinstance(change, Upsert):
            keys, partition_by = list(change.keys), change.partition_by
            if change.withdrawn is not None and table in self:
                df = union_sources(
                    df, change.withdrawn.selectExpr(*keys, "true AS _withdrawn")
                )
        n_folders = len(entry["folders"])
        needs_compaction = n_folders >= self._max_folders
        if (
            (needs_compaction and keys)
            or (n_folders and pending)
            or (n_folders > 1 and keys != entry["keys"])
        ):
            retained, parts = [], [self.read(table), df]
        elif needs_compaction:
            retained = _get_folders_exempt_from_compaction(
                entry["folders"], self.version + 1
            )
            parts = [
                union_sources(
                    df,
                    *(
                        self._load(table, folder)
                        for folder in self.folders(table)[len(retained) :]
                    ),
                )
            ]
        else:
            retained, parts = entry["folders"], [*pending, df]
        return (
            retained,
            keys,
            [Replace(part, entry["format"], partition_by) for part in parts],
        )

    def _write(self, folder: str, part: Replace) -> None:
        options = _WRITE_OPTIONS.get(part.format, {})
        part.rows.write.save(
            f"{self.root}/{folder}",
            part.format,
            partitionBy=list(part.partition_by),
            **options,
        )

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._folder.holds(_get_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def version_of(folder: str) -> int:
    """Return the version of the commit that wrote a table folder."""
    return int(folder.rpartition("/")[2].partition("-")[0])


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _get_folders_exempt_from_compaction(folders: list[str], version: int) -> list[str]:
    """Return the folders through the last one spanning more commits than all later ones combined, or just the first."""
    retained = folders[:-1]
    while len(retained) > 1 and version_of(retained[-1]) - version_of(
        retained[-2]
    ) <= version - version_of(retained[-1]):
        retained.pop()
    return retained


def _merge_layers_by_key(layers: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from its latest layer. The base layer, usually the largest, is only on the probe side."""
    if len(layers) == 1:
        return layers[0]
    indexed_layers = [
        layer.selectExpr("*", f"{index} AS _layer")
        for index, layer in enumerate(layers)
    ]
    latest_layer = (
        union_sources(*indexed_layers[1:])
        .groupBy(*keys)
        .agg(expr("max(_layer) AS _last"))
    )
    df = union_sources(*indexed_layers)
    return (
        skew_join(df, latest_layer, keys)
        .filter("_layer = coalesce(_last, 0)")
        .select(df.columns)
        .drop("_layer")
    )
