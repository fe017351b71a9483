"""Upsert incoming records into the review and business tables.

The first upsert into an output directory starts from the base table; later ones start from the table
published there. The table and its ``quarantine`` are published atomically, so an interrupted run leaves
the previous versions intact. Incoming records replace entire rows, so reruns are idempotent.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.operators.merge import latest_per_key, merge_repeating, merge_unique
from starbasket.plans.outputs import resolve_output_folder
from starbasket.sources.lines import read_lines
from starbasket.sources.records import BUSINESS_FIELDS, REVIEW_FIELDS, parse_json_lines
from starbasket.sources.scratch import materialize
from starbasket.sources.store import Store
from starbasket.sources.tables import SCHEMAS, table_path


class UpsertTarget(NamedTuple):
    fields: Mapping[str, str]
    key: str
    merge: Callable[[DataFrame, DataFrame, str], DataFrame]


UPSERT_TARGETS = {
    "reviews": UpsertTarget(REVIEW_FIELDS, "review_id", merge_unique),
    "businesses": UpsertTarget(BUSINESS_FIELDS, "business_id", merge_repeating),
}


def run_upsert(
    spark: SparkSession, table: str, stored_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Upsert JSON Lines input into the reviews or businesses table, using the last line for each key.

    Returns the merged table with the ``action`` applied to each row.
    """
    if table not in UPSERT_TARGETS:
        raise ValueError(
            f"table must be one of {sorted(UPSERT_TARGETS)}, got {table!r}"
        )
    fields, key, merge = UPSERT_TARGETS[table]
    store = Store(spark, output_path)
    existing = (
        store.read(table)
        if table in store
        else spark.read.schema(SCHEMAS[table]).parquet(stored_path)
    )

    records = parse_json_lines(read_lines(spark, input_path), fields)
    records = materialize(
        records.withColumn("line", F.when(F.isnull(key), F.col("line")))
    )
    with store.publishing():
        store.replace(
            "quarantine", records.filter(F.isnull(key)).select("file_name", "line")
        )
        merged = store.replace(
            table, merge(existing, latest_per_key(records, key, list(fields)), key)
        )
    return merged.withColumnRenamed("_action", "action")


def review_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated reviews into the reviews table."""
    input_paths = table_path(data_dir, "reviews"), table_path(data_dir, "review_lines")
    return run_upsert(
        spark, "reviews", *input_paths, resolve_output_folder(spark, output_dir)
    )


def business_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming listings into the businesses table, retaining businesses absent from the input."""
    input_paths = table_path(data_dir, "businesses"), table_path(
        data_dir, "business_lines"
    )
    return run_upsert(
        spark, "businesses", *input_paths, resolve_output_folder(spark, output_dir)
    )
