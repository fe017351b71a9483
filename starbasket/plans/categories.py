"""Ratings and rankings by business category, computed from the stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbasket.functions.fields import extract_year
from starbasket.operators.listings import explode_business_categories
from starbasket.operators.ranking import top_n_per_group
from starbasket.operators.ratings import (
    sum_rating_totals,
    rating_sort_order,
    aggregate_business_ratings,
    join_listing_categories,
)
from starbasket.operators.skew import lookup_join
from starbasket.plans.defaults import POPULARITY_THRESHOLD, TOP_N
from starbasket.sources.tables import read_table


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, rated business count and average stars for each category."""
    totals = aggregate_business_ratings(read_table(spark, data_dir, "reviews"))
    joined = join_listing_categories(
        totals, read_table(spark, data_dir, "businesses").drop("state")
    )
    ratings = sum_rating_totals(
        joined, ["category"], F.count_distinct("business_id").alias("n_businesses")
    )
    return ratings.select("category", "n_ratings", "n_businesses", "avg_stars")


def top_categories_by_state(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the top n categories by average stars for each state."""
    totals = aggregate_business_ratings(read_table(spark, data_dir, "reviews"))
    businesses = read_table(spark, data_dir, "businesses").filter("state IS NOT NULL")
    ratings = sum_rating_totals(
        join_listing_categories(totals, businesses), ["state", "category"]
    )
    top = top_n_per_group(ratings, ["state"], rating_sort_order(), n)
    return top.select("state", "rank", "category", "n_ratings", "avg_stars")


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's average stars per year, along with the previous calendar year's average."""
    reviews = read_table(spark, data_dir, "reviews").withColumn("year", extract_year())
    totals = aggregate_business_ratings(reviews.filter("year IS NOT NULL"), by=["year"])
    joined = join_listing_categories(
        totals, read_table(spark, data_dir, "businesses").drop("state")
    )
    prev_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    return sum_rating_totals(joined, ["category", "year"]).select(
        "category",
        "year",
        "n_ratings",
        "avg_stars",
        F.first("avg_stars").over(prev_year_window).alias("prev_avg_stars"),
    )


def top_businesses_by_category(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_N,
    popular_above: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the top n popular businesses by review count for each category."""
    popular = (
        read_table(spark, data_dir, "reviews")
        .groupBy("business_id")
        .agg(F.count("*").alias("n_reviews"))
        .filter(F.col("n_reviews") > popular_above)
    )
    categories = explode_business_categories(read_table(spark, data_dir, "businesses"))
    joined = lookup_join(categories, popular, ["business_id"])
    top = top_n_per_group(joined, ["category"], [F.desc("n_reviews"), "business_id"], n)
    return top.select("category", "rank", "business_id", "n_reviews")
