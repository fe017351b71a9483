"""Star rating aggregates per business and per category.

Intermediate aggregates hold a count and a sum, never a mean. Ratings are pre-aggregated per business before
any join to avoid skew: even a business with a third of all reviews is a single row in the category join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.functions.fields import split_categories, finite_stars
from starbasket.operators.skew import lookup_join


def rating_aggregates() -> list[Column]:
    """Return the ``n_ratings`` and ``sum_stars`` aggregate expressions over finite star ratings."""
    return [
        F.count(finite_stars()).alias("n_ratings"),
        F.sum(finite_stars()).alias("sum_stars"),
    ]


def aggregate_business_ratings(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rating totals of each rated business, further grouped by the ``by`` columns."""
    return (
        reviews.groupBy("business_id", *by)
        .agg(*rating_aggregates())
        .filter("n_ratings > 0")
    )


def join_listing_categories(totals: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join the totals to business listings and explode to one row per ``category``, keeping duplicates."""
    valid_listings = businesses.filter(
        "business_id IS NOT NULL AND categories IS NOT NULL"
    )
    return lookup_join(valid_listings, totals, ["business_id"]).withColumn(
        "category", F.explode(split_categories())
    )


def sum_rating_totals(
    totals: DataFrame, group_keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Sum the totals per key and add the mean, ``avg_stars``, which is null if there are no ratings."""
    return (
        totals.groupBy(*group_keys)
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("sum_stars").alias("sum_stars"),
            *extra_aggregates
        )
        .withColumn("avg_stars", F.try_divide("sum_stars", "n_ratings"))
    )


def aggregate_category_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``n_ratings``, ``sum_stars`` and ``avg_stars`` per ``category``, weighting businesses by rating count."""
    return sum_rating_totals(
        join_listing_categories(aggregate_business_ratings(reviews), businesses),
        ["category"],
    )


def rating_sort_order() -> list[Column | str]:
    return [F.desc("avg_stars"), "category"]
