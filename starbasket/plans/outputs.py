"""Job result type and output path helpers. Output defaults to a scratch directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starbasket.sources.scratch import new_scratch_path
from starbasket.sources.store import Store


class JobResult(NamedTuple):
    """A job's output rows and the number of input lines it skipped."""

    rows: DataFrame
    skipped_lines: int


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return (
        new_scratch_path(spark, "output")
        if output_dir is None
        else output_dir.rstrip("/")
    )


def resolve_report_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/report.json"


def open_store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, resolve_output_folder(spark, output_dir))
