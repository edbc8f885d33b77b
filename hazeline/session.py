"""Spark session builders tuned for these jobs. Every job also runs on a user-supplied session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches by country and week have hundreds of groups; above 128, Spark would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams run the same plans every micro-batch; the default of 100 entries would force repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streams whose state grows with message volume: keep state on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hazeline").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def build_stream_session(
    spark: SparkSession, state_partitions: int | None = None, large_state: bool = False
) -> SparkSession:
    """Return a copy of the session configured for stateful streaming, leaving the original unchanged.

    `state_partitions` is fixed for the lifetime of a checkpoint, and each partition writes files in every micro-batch.
    It defaults to the session's shuffle partitions if explicitly set, and otherwise to the number of cores. With
    `large_state`, state is stored on disk in RocksDB.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    settings = spark.conf.getAll | (LARGE_STATE_SETTINGS if large_state else {})
    settings[partitions_key] = str(
        state_partitions
        or settings.get(partitions_key)
        or spark.sparkContext.defaultParallelism
    )
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
