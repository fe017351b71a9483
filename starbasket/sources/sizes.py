"""Inspect a DataFrame's query plan and size estimates without triggering a Spark job.

Data counts as small if it fits within the session's ``spark.sql.autoBroadcastJoinThreshold``.
"""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def broadcast_bytes(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def _is_within_broadcast_threshold(df: DataFrame, plan: JavaObject) -> bool:
    return plan.stats().sizeInBytes() <= broadcast_bytes(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return _is_within_broadcast_threshold(df, df._jdf.queryExecution().optimizedPlan())


def _tables(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def sources_fit_broadcast(df: DataFrame) -> bool:
    """Return whether every source table of the DataFrame is within the broadcast threshold."""
    return all(_is_within_broadcast_threshold(df, table) for table in _tables(df))


def estimate_source_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source tables in bytes, or None if the planner has no estimate."""
    total_bytes = sum(table.stats().sizeInBytes() for table in _tables(df))
    return (
        total_bytes
        if total_bytes < df.sparkSession._jconf.defaultSizeInBytes()
        else None
    )


def needs_shuffle(df: DataFrame) -> bool:
    return (
        re.search(r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString())
        is not None
    )
