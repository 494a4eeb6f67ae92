"""Utilities for Hadoop-compatible file systems and the cluster's shared scratch space."""

import tempfile
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """File system operations that Spark's readers and writers do not provide. None of them deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.holds(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subfolder))
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def holds_folder(self, name: str) -> bool:
        return (
            self.holds(name)
            and self._files.getFileStatus(self._child(name)).isDirectory()
        )

    def make(self, subfolder: str) -> None:
        self._files.mkdirs(self._child(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        if self.holds(dst) or not self._files.rename(
            self._child(src), self._child(dst)
        ):
            raise FileExistsError(
                f"cannot create {self.path}/{dst}; is another job writing there?"
            )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if not configured_dir and not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    elif configured_dir and not (
        current_dir and urlsplit(configured_dir).path.strip("./") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like `checkpoint`, but as Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which iterative self-joins would square on every iteration.
    """
    path = generate_temp_path(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
