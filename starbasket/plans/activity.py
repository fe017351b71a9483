"""User review activity, overall and by year. A null id counts as one user or business."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import finite_stars, extract_year
from starbasket.operators.ranking import top_n_per_group
from starbasket.plans.defaults import TOP_N
from starbasket.sources.tables import read_table


def _count_distinct_with_null(column: str) -> Column:
    return F.expr(f"count(DISTINCT {column}) + max(int({column} IS NULL))")


def yearly_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, users and businesses and average the stars per year; undated reviews get a null year."""
    return (
        read_table(spark, data_dir, "reviews")
        .withColumn("year", extract_year())
        .groupBy("year")
        .agg(
            F.count("*").alias("n_reviews"),
            _count_distinct_with_null("user_id").alias("n_users"),
            _count_distinct_with_null("business_id").alias("n_businesses"),
            F.avg(finite_stars()).alias("avg_stars"),
        )
    )


def user_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's reviews and distinct businesses, and average their stars."""
    return (
        read_table(spark, data_dir, "reviews")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("business_id").alias("n_businesses"),
            F.avg(finite_stars()).alias("avg_stars"),
        )
    )


def top_users_by_year(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the top n users by review count for each year."""
    counts = (
        read_table(spark, data_dir, "reviews")
        .groupBy(extract_year().alias("year"), "user_id")
        .agg(F.count("*").alias("n_reviews"))
        .filter("year IS NOT NULL")
    )
    top = top_n_per_group(counts, ["year"], [F.desc("n_reviews"), "user_id"], n)
    return top.select("year", "rank", "user_id", "n_reviews")
