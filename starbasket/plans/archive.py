"""An archive of reviews with valid dates, partitioned by year so that date range queries can prune partitions."""

import logging
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starbasket.functions.fields import is_in_year, parse_date
from starbasket.plans.defaults import DEFAULT_YEAR
from starbasket.plans.outputs import resolve_output_folder
from starbasket.sources.json_report import write_report
from starbasket.sources.part_folder import PartFolder
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

# Readers of the archive skip names that start with an underscore.
QUARANTINE_DIR = "_quarantine/reviews"
RANGE_REPORT_FILE = "_range.json"

_ARCHIVE_SCHEMA = f"{SCHEMAS['reviews']}, review_day date"
_QUARANTINE_SCHEMA = f"{SCHEMAS['reviews']}, status string"


def run_archive(
    spark: SparkSession,
    review_path: str,
    archive_path: str,
    start: str,
    end: str,
    year: int | None = None,
) -> DataFrame:
    """Archive a Parquet table of reviews and report how many fall in the date range [``start``, ``end``).

    Reviews are deduplicated by id. Those with a valid date are written, with ``review_day``, to partition ``year=N``;
    the rest go to ``_quarantine/reviews`` as missing or unreadable. If ``year`` is given, only that partition is
    overwritten. The count is written to ``_range.json``. Returns each review's ``status``, date and ``in_range`` flag.
    """
    start_date = date.fromisoformat(start)
    end_date = date.fromisoformat(end)
    reviews = (
        spark.read.schema(SCHEMAS["reviews"])
        .parquet(review_path)
        .withColumn("review_day", parse_date())
    )
    quarantine = _open_parquet_folder(
        spark, f"{archive_path}/{QUARANTINE_DIR}", _QUARANTINE_SCHEMA
    )
    should_quarantine = year is None or quarantine.facts is None
    if year is not None:
        reviews = reviews.where(
            is_in_year(reviews, year, "review_day")
            | (F.isnull("review_day") & should_quarantine)
        )
    reviews = materialize(reviews.dropDuplicates(["review_id"]))
    if should_quarantine:
        status = F.expr("if(date != '', 'unreadable', 'missing') AS status")
        quarantine.replace(
            reviews.where("review_day IS NULL")
            .select("*", status)
            .drop("review_day")
            .write.parquet
        )

    # Including the id splits skewed days across tasks; sorting lets range queries skip most of a year's row groups.
    sort_columns = ["year", "review_day", "review_id"]
    valid_reviews = reviews.where("review_day IS NOT NULL").withColumn(
        "year", F.year("review_day")
    )
    writer = (
        valid_reviews.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .write.partitionBy("year")
    )
    _open_parquet_folder(spark, archive_path, _ARCHIVE_SCHEMA).replace(
        writer.parquet, "" if year is None else f"year={year}/"
    )

    n_reviews = run_archive_range(spark, archive_path, start, end).count()
    log.info("%d reviews lie from %s to before %s", n_reviews, start, end)
    write_report(
        spark,
        f"{archive_path}/{RANGE_REPORT_FILE}",
        {"start": start, "end": end, "n_reviews": n_reviews},
    )
    archived = _read_archive(spark, archive_path).select(
        "review_id",
        F.lit("ok").alias("status"),
        "review_day",
        "year",
        _in_date_range(start_date, end_date).alias("in_range"),
    )
    quarantined = spark.read.schema(_QUARANTINE_SCHEMA).parquet(quarantine.path)
    return archived.union(
        quarantined.selectExpr("review_id", "status", "NULL", "NULL", "false")
    )


def review_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = f"{DEFAULT_YEAR}-01-01",
    end: str = f"{DEFAULT_YEAR + 1}-01-01",
) -> DataFrame:
    """Archive the stored reviews by year, quarantine those without a valid date, and flag those in a date range."""
    return run_archive(
        spark,
        table_path(data_dir, "reviews"),
        resolve_output_folder(spark, output_dir),
        start,
        end,
    )


def run_archive_range(
    spark: SparkSession, archive_path: str, start: str, end: str
) -> DataFrame:
    """Return the archived reviews in [``start``, ``end``), reading only the matching year partitions."""
    start_date = date.fromisoformat(start)
    end_date = date.fromisoformat(end)
    last_date = end_date - timedelta(days=1) if start_date < end_date else start_date
    return _read_archive(spark, archive_path).where(
        F.col("year").between(start_date.year, last_date.year)
        & _in_date_range(start_date, end_date)
    )


def run_year_reviews(
    spark: SparkSession,
    review_path: str,
    year: int = DEFAULT_YEAR,
    date_column: str = "date",
) -> DataFrame:
    """Return one year's reviews from any Parquet table. The date column may be a string, date or timestamp."""
    reviews = spark.read.parquet(review_path)
    return reviews.where(is_in_year(reviews, year, date_column))


def _in_date_range(start: date, stop: date) -> Column:
    return (F.col("review_day") >= F.expr(f"DATE '{start}'")) & (
        F.col("review_day") < F.expr(f"DATE '{stop}'")
    )


def _read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archive only if complete: a run interrupted during renames may leave both old and new part files."""
    if PartFolder(spark, archive_path).facts is None:
        raise FileNotFoundError(
            f"{archive_path} holds no finished archive; run the job that writes it again"
        )
    return spark.read.schema(f"{_ARCHIVE_SCHEMA}, year int").parquet(
        archive_path, pathGlobFilter="part-*.parquet"
    )


def _open_parquet_folder(spark: SparkSession, path: str, schema: str) -> PartFolder:
    empty_parquet = pa.BufferOutputStream()
    pq.write_table(
        to_arrow_schema(StructType.fromDDL(schema)).empty_table(), empty_parquet
    )
    return PartFolder(spark, path, empty_parquet.getvalue().to_pybytes())
