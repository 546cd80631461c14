"""Spark session creation and configuration helpers."""

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use RocksDB because open window state can exceed the heap. Checkpoint only the changelog and
    # disable row count tracking, which would cost a read per write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # By default an idle query lists its input folders a hundred times a second.
    "spark.sql.streaming.pollingDelay": "100ms",
    # Let a task write several batches or partitions concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Micro-batches and restarts repeat the same plans, so they can share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression takes longer than a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Return the active session or create one; cluster settings come from ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()
    )
    # Spark's default of 200 shuffle partitions would slow down every micro-batch in local mode.
    if is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions. Range, shard and salt counts scale with it."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
