"""Create Spark sessions tuned for these jobs. The jobs also run in a user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on URLs and deliveries rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above this size, the JVM interprets generated methods instead of JIT-compiling them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch generates more classes than the default cache holds, and isolated sessions would not share them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Streaming state never expires, so at cluster scale use RocksDB to keep it off the executor heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session on the master specified by ``spark-submit``."""
    return _get_or_create_session({**_CLUSTER_SETTINGS, **(settings or {})})


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _get_or_create_session({**local_settings, **(settings or {})})


def _get_or_create_session(settings: Mapping[str, str]) -> SparkSession:
    return (
        SparkSession.builder.appName("gleanery")
        .config(map={**SETTINGS, **settings})
        .getOrCreate()
    )
