"""The train/test split shared by the models: train on historical data and evaluate on the latest year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.functions.fields import contains_year

HOLDOUT_YEAR = 2019
MIN_STARS, MAX_STARS = 1.0, 5.0


def split_by_year(reviews: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split reviews into a training set, which includes undated reviews, and a holdout set for ``year``."""
    is_held_out = contains_year(year)
    return reviews.filter(~is_held_out), reviews.filter(is_held_out)


def deduplicate_ratings(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``review_id``, ``stars`` and ``columns`` for reviews with a valid star rating."""
    valid_reviews = reviews.filter(F.col("stars").between(MIN_STARS, MAX_STARS))
    return valid_reviews.select("review_id", "stars", *columns).distinct()


def mean_stars() -> Column:
    """Return the mean of ``stars``, or the midpoint of the scale if there are no ratings."""
    return F.coalesce(F.avg("stars"), F.lit((MIN_STARS + MAX_STARS) / 2))


def clip_to_star_range(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(MIN_STARS)), F.lit(MAX_STARS))
