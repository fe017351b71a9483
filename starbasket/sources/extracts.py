"""User-business CSV extracts that round-trip losslessly and are replaced atomically.

Tasks write part files to a hidden staging directory. The parts are concatenated into one file (see ``joining``),
which is committed with a single rename. Even if a job is interrupted, readers see either the complete old
extract or the complete new one.

A path that ends in ``.csv`` or points to an existing file is used as the file. Any other is its parent directory.
"""

import re
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.operators.ranking import with_running_total
from starbasket.sources.files import Location
from starbasket.sources.joining import concat_part_files
from starbasket.sources.part_folder import PartFolder, SingleFile
from starbasket.sources.records import read_pairs
from starbasket.sources.tables import SCHEMAS, literal_table

EXTRACT = "extract"
HEADER = "user_id,business_id"

# Matches a quoted field (with quotes escaped by doubling) or an unquoted field.
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,"]*+)'


def open_extract(
    spark: SparkSession, path: str, as_file: bool = False
) -> PartFolder | SingleFile:
    location = Location(spark, path)
    is_file = location.is_file() if location.exists() else path.endswith(".csv")
    return (
        SingleFile(spark, path)
        if as_file or is_file
        else PartFolder(spark, path, f"{HEADER}\n".encode())
    )


def write_extract(
    pairs: DataFrame, path: str, as_file: bool = False, **facts: Any
) -> None:
    """Write the pairs, overwriting any existing extract. ``as_file`` forces the path to be treated as a file."""
    extract = open_extract(pairs.sparkSession, path, as_file)
    extract.replace(
        lambda staging_dir: write_csv_file(pairs, f"{staging_dir}/part-0.csv"), **facts
    )


def write_csv_file(pairs: DataFrame, path: str) -> None:
    """Write the pairs to a single CSV file with a header and commit it with an atomic rename."""
    target = Location(pairs.sparkSession, path)
    with target.draft_beside() as staging_dir:
        pairs.select(_format_csv_line()).write.text(staging_dir.path, lineSep="\n")
        target.take_over(concat_part_files(staging_dir, f"{HEADER}\n"))


def write_state_extracts(pairs: DataFrame, path: str, within: str = "") -> None:
    """Write one ``state=NAME`` extract per ``state`` in a single pass. Each is committed by a separate rename."""
    spark = pairs.sparkSession

    def write_partitions(output_dir: str) -> None:
        with Location(spark, output_dir).draft_beside() as staging_dir:
            pairs.select("state", _format_csv_line()).write.partitionBy("state").text(
                staging_dir.path, lineSep="\n"
            )
            for partition in staging_dir.subfolders():
                Location(spark, f"{output_dir}/{partition}/part-0.csv").take_over(
                    concat_part_files(staging_dir.child(partition), f"{HEADER}\n")
                )

    PartFolder(spark, path, f"{HEADER}\n".encode()).replace(write_partitions, within)


def _format_csv_line() -> Column:
    """Format a pair as CSV, preserving spaces. Quote IDs where CSV requires it or they could be read as the header."""

    def format_field(name: str) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            F.col(name).isin("", "user_id") | F.col(name).rlike('[",\r\n]'), quoted
        ).otherwise(F.col(name))

    return F.concat(
        format_field("user_id"), F.lit(","), format_field("business_id")
    ).alias("value")


def read_extract(
    spark: SparkSession, path: str, partitioned_by: str | None = None
) -> DataFrame:
    """Read the pairs from an extract. Files are splittable across tasks, even if IDs contain line breaks."""
    partition_cols = [partitioned_by] if partitioned_by else []
    if partitioned_by and not Location(spark, f"{path}/{partitioned_by}=*").matches():
        return literal_table(
            spark, [], f"{SCHEMAS['interactions']}, {partitioned_by} string"
        )
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in ["value", *partition_cols])
    )
    glob_filter = None if Location(spark, path).is_file() else "part-*.csv"
    records = _merge_multiline_records(
        reader.text(path, lineSep="\n", pathGlobFilter=glob_filter), partition_cols
    )
    id_cols = (
        _parse_csv_field(field_number).alias(name)
        for field_number, name in enumerate(HEADER.split(","), 1)
    )
    return records.filter(F.col("value") != HEADER).select(*id_cols, *partition_cols)


def _merge_multiline_records(lines: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Reassemble multiline CSV records, each of which starts and ends on a line with an odd number of quotes.

    Spark's built-in multiline reader would process each file in a single task.
    """
    quote_parity = """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
    if not lines.filter(f"{quote_parity} = 1").count():
        return lines
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines = with_running_total(
        lines.select("*", "_metadata.file_path", sort_key),
        ["file_path"],
        ["place"],
        quote_parity,
    )
    is_multiline = F.expr(f"{quote_parity} = 1 OR running % 2 = 1")
    merged_value = F.expr(
        "array_join(sort_array(collect_list(struct(place, value))).value, '\\n') AS value"
    )
    records = (
        lines.filter(is_multiline)
        .groupBy(*partition_cols, "file_path", F.expr("(running + 1) DIV 2"))
        .agg(merged_value)
    )
    return (
        lines.filter(~is_multiline)
        .select("value", *partition_cols)
        .union(records.select("value", *partition_cols))
    )


def _parse_csv_field(field_number: int) -> Column:
    raw_field = F.regexp_extract(
        "value", rf"\A{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}\z", field_number
    )
    unquoted = F.replace(
        F.regexp_replace(raw_field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(F.col("value").contains('"'), unquoted).otherwise(
        F.split_part("value", F.lit(","), F.lit(field_number))
    )


def read_extract_or_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read pairs from an extract, a single state partition of an extract, or raw CSV input."""
    extract = open_extract(spark, re.sub("/state=[^/]*/?$", "", path))
    if not extract.was_written():
        return read_pairs(spark, path)
    if not extract.has_content():
        raise FileNotFoundError(f"the first run that wrote {path} has not finished")
    return read_extract(spark, path)
