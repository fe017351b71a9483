"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starbasket.sources.files import Location

LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "reviews": (
        "review_id string, user_id string, business_id string, "
        "stars double, date string, text string"
    ),
    "businesses": "business_id string, categories string, state string",
    "interactions": "user_id string, business_id string",
    "watch_sets": "set_id bigint, business_ids array<string>",
    "review_lines": LINE_SCHEMA,
    "business_lines": LINE_SCHEMA,
    "interaction_lines": LINE_SCHEMA,
    "stopword_lines": "line_id bigint, line string",
}

# The typical size of a Parquet row group, the smallest unit that a scan can assign to a task.
ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_path_versions(spark: SparkSession, *paths: str) -> list[list]:
    """Return the path, file count, size and mtime of each path or glob match, so resumed jobs can detect input changes."""
    locations = [
        Location(spark, match)
        for path in paths
        for match in Location(spark, path).matches()
    ]
    return [
        [location.path, *location.usage(), location.modified_at()]
        for location in locations
    ]


def get_table_versions(spark: SparkSession, data_dir: str, *names: str) -> list[list]:
    return get_path_versions(spark, *(table_path(data_dir, name) for name in names))


def repartition_if_few_row_groups(scan_df: DataFrame, path: str) -> DataFrame:
    """Repartition a Parquet scan that has too few row groups to use the available cores.

    This is worthwhile before expensive per-row work, such as parsing. Large tables are never repartitioned.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    location = Location(scan_df.sparkSession, path)
    # A glob pattern does not exist as a literal path, so assume it matches enough files.
    n_files, n_bytes = location.usage() if location.exists() else (n_cores, 0)
    if 2 * max(n_files, n_bytes / ROW_GROUP_BYTES) >= n_cores:
        return scan_df
    return scan_df.repartition(
        n_cores, scan_df.metadataColumn("_metadata")["row_index"]
    )


def read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table, repartitioning if needed to parallelize tokenization."""
    return repartition_if_few_row_groups(
        read_table(spark, data_dir, "reviews"), table_path(data_dir, "reviews")
    )


def literal_struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs from a small number of rows."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return F.from_json(F.lit(rows_json), ArrayType(struct_type))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_struct_array(rows, schema))
    )
