"""Helpers for identifying documents and safely adding columns to caller-provided DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any existing columns with the same names."""
    temp_col = unused_column_name(df, "result")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def document_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or duplicated. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key, chosen deterministically. Each task deduplicates locally before the shuffle."""
    row_number_col = unused_column_name(df, "number")
    sort_cols = [f"`{name}`" for name in df.columns if name != "text"]
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.struct(*sort_cols).cast("string"))
    )
    return (
        df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53
