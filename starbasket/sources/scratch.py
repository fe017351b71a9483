"""Materialize intermediate tables in the cluster's shared folder.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, support column pruning, and give the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starbasket.sources.files import Location
from starbasket.sources.sizes import needs_shuffle, sources_fit_broadcast

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None or folder.startswith(tuple(_application_folders.values())):
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file://{tempfile.gettempdir()}"
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = Location(
            spark, get_shared_folder(spark)
        ).make_temporary_folder()
    return _application_folders[app_id]


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scoped_scratch_folder.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession, purpose: str = "table") -> str:
    """Return a unique path in the shared folder. By default, data written there is kept until the application ends."""
    return f"{_get_scratch_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that long-running jobs do not accumulate it."""
    with Location(
        spark, _get_application_folder(spark)
    ).temporary_folder() as folder, _use_scratch_folder(folder):
        yield


def iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], tuple[DataFrame, bool]]
) -> DataFrame:
    """Apply ``step`` until convergence. It must return a materialized DataFrame and a convergence flag.

    Each iteration's scratch tables are released when the next one finishes, so at most two iterations use storage.
    """
    scratch_root = Location(rows.sparkSession, _get_scratch_folder(rows.sparkSession))
    release_previous, converged = None, False
    while not converged:
        folder, release = scratch_root.make_releasable_folder("pass")
        with _use_scratch_folder(folder):
            rows, converged = step(rows)
        if release_previous:
            release_previous()
        release_previous = release
    return rows


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, unless the session configures it explicitly."""
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it.

    The write's shuffle files cannot be reused, so they are deleted immediately instead of at garbage collection.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table for reuse downstream or in the next iteration of a loop."""
    return write_table(rows, new_scratch_path(rows.sparkSession))


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is cheap to recompute: its sources are small or it needs no shuffle."""
    return (
        materialize(rows)
        if not sources_fit_broadcast(rows) and needs_shuffle(rows)
        else rows
    )


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next write, without an extra pass over the data."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with the observed metric values."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint that preserves the current partitioning and lasts until the application ends."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_application_folder(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    Location(
        rows.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    ).remove_at_exit()
    return checkpointed_df
