"""Readers for corpus tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starbasket.sources.tables import repartition_if_few_row_groups, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to parallelize expensive text processing."""
    return repartition_if_few_row_groups(
        read_corpus_table(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
    )
