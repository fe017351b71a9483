"""Recommended Spark session configuration for the jobs."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression slows query planning significantly.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs generate more classes per iteration than the default codegen cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keeps skewed shuffle blocks visible to adaptive query execution when there are thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# Applied only if not already set in the cluster configuration.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of users and reviews, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "starbasket", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Jobs can also run on any existing session."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
