"""Data quality checks for records that other jobs would silently drop, duplicate or misparse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import extract_year_string
from starbasket.sources.lines import read_lines
from starbasket.sources.records import (
    BUSINESS_FIELDS,
    review_fields,
    typed_field,
    with_raw_record,
)
from starbasket.sources.tables import read_table, table_path

# The fields that the reports rely on, per landing table.
EXPECTED_FIELDS = {
    "review_lines": review_fields("user_id", "business_id", "stars", "date", "text"),
    "business_lines": BUSINESS_FIELDS,
}
FIELD_STATUSES = ("unreadable", "absent", "null", "wrong_type", "good")


def audit_fields(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Count the lines per ``file_name`` and ``field``, in total and by validation status."""
    field_statuses = [
        F.struct(
            F.lit(name).alias("field"),
            F.when(F.isnull("record"), "unreadable")
            .when(F.isnull(f"record.{name}"), "absent")
            .when(F.is_variant_null(f"record.{name}"), "null")
            .when(typed_field(name, data_type).isNull(), "wrong_type")
            .otherwise("good")
            .alias("finding"),
        )
        for name, data_type in fields.items()
    ]
    counts = [
        F.expr(f"count_if(finding = '{status}') AS n_{status}")
        for status in FIELD_STATUSES
    ]
    return (
        with_raw_record(lines, fields)
        .select("file_name", F.inline(F.array(*field_statuses)))
        .groupBy("file_name", "field")
        .agg(F.count("*").alias("n_lines"), *counts)
    )


def json_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, null and wrongly typed values of each expected field in each input file."""

    def audit_source(source: str) -> DataFrame:
        lines = read_lines(spark, table_path(data_dir, source))
        return audit_fields(lines, EXPECTED_FIELDS[source]).select(
            F.lit(source).alias("source"), "*"
        )

    return audit_source("review_lines").union(audit_source("business_lines"))


def review_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews in total and per failed check: duplicates, invalid fields and business references."""
    review_checks = {
        "null_user": F.isnull("user_id"),
        "bad_stars": F.expr("(stars BETWEEN 1 AND 5) IS NOT TRUE"),
        "no_year": extract_year_string().isNull(),
        "null_text": F.isnull("text"),
    }
    business_checks = {
        "null_business": "business_id IS NULL",
        "unknown_business": "business_id IS NOT NULL AND n_listings IS NULL",
        "repeated_business": "n_listings > 1",
        "no_categories": "n_with_categories = 0",
    }
    # Duplicates of a review are identical in every column, so the first groupBy yields one row per review.
    per_business = (
        read_table(spark, data_dir, "reviews")
        .withColumns(review_checks)
        .groupBy("review_id", "business_id", *review_checks)
        .agg(F.count("*").alias("n"))
        .groupBy("business_id", *review_checks)
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_distinct"))
    )
    listings = (
        read_table(spark, data_dir, "businesses")
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_listings"),
            F.count("categories").alias("n_with_categories"),
        )
    )
    conditions = {name: name for name in review_checks} | business_checks
    checks = {"all": "n", "repeated": "n - n_distinct"}
    checks |= {name: f"if({condition}, n, 0)" for name, condition in conditions.items()}
    return (
        per_business.join(listings, "business_id", "left")
        .selectExpr(
            *(
                f"coalesce(sum({count_sql}), 0) AS `{name}`"
                for name, count_sql in checks.items()
            )
        )
        .unpivot([], list(checks), "check_name", "n_rows")
    )
