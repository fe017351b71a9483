"""Read raw input as one row per line.

Input is either text files (JSON Lines, CSV or a word list, given as a file, directory or glob pattern) or a
landing table, whose path ends in ``.parquet`` and which stores such files as one row per line. Every
job that takes raw input accepts both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.sources.tables import (
    LINE_SCHEMA,
    repartition_if_few_row_groups,
    table_path,
)


def is_landing_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, costly_to_parse: bool = True
) -> DataFrame:
    """Read raw input as ``file_name``, ``line`` and ``arrival``, a sort key for ingestion order.

    Text files are treated as arriving in file name order.
    """
    if is_landing_table(path):
        lines = spark.read.schema(LINE_SCHEMA).parquet(path)
        lines = repartition_if_few_row_groups(lines, path) if costly_to_parse else lines
        return lines.selectExpr("file_name", "line", "line_id AS arrival")
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        sort_key.alias("arrival"),
    )


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read stopwords as one ``word`` per row, without normalization. A line may have several space-separated words."""
    file_format = "parquet" if is_landing_table(path) else "text"
    lines = spark.read.schema("line string").format(file_format).load(path)
    return lines.select(F.explode(F.split("line", " ")).alias("word"))


def read_stopword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stopwords(spark, table_path(data_dir, "stopword_lines"))
