"""Predict star ratings as the global mean plus a business bias and a user bias.

These are Koren's baseline predictors. Most users have too few reviews to model their preferences,
but enough to estimate their rating bias. The model is stored as two plain tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.models.holdout import (
    HOLDOUT_YEAR,
    mean_stars,
    clip_to_star_range,
    deduplicate_ratings,
    split_by_year,
)
from starbasket.operators.skew import lookup_join
from starbasket.plans.outputs import open_store
from starbasket.sources.scratch import materialize_with_metrics, materialize_if_needed
from starbasket.sources.store import Store
from starbasket.sources.tables import read_table

# Smoothing pseudo-counts: each bias is averaged over this many extra reviews with zero residual.
BUSINESS_DAMPING = 2
USER_DAMPING = 4


def _estimate_bias(
    ratings: DataFrame, key: str, residual: Column, damping: int, name: str
) -> DataFrame:
    bias = F.sum(residual) / (F.count("*") + damping)
    return ratings.filter(F.isnotnull(key)).groupBy(key).agg(bias.alias(name))


def train(ratings: DataFrame, model: Store) -> None:
    """Train on ``user_id``, ``business_id`` and ``stars``, and publish the model."""
    ratings, metrics = materialize_with_metrics(
        ratings.select("user_id", "business_id", "stars"), mean=mean_stars()
    )
    residual = F.col("stars") - metrics["mean"]
    with model.publishing(**metrics):
        business_biases = model.replace(
            "businesses",
            _estimate_bias(
                ratings, "business_id", residual, BUSINESS_DAMPING, "business_bias"
            ),
        )
        with_business_bias = lookup_join(
            ratings, business_biases, ["business_id"], "left"
        )
        residual -= F.zeroifnull("business_bias")
        model.replace(
            "users",
            _estimate_bias(
                with_business_bias, "user_id", residual, USER_DAMPING, "user_bias"
            ),
        )


def predict(pairs: DataFrame, model: Store) -> DataFrame:
    """Add ``predicted_stars`` to rows of ``user_id`` and ``business_id``. Unknown ids get zero bias."""
    pairs = materialize_if_needed(pairs)
    with_biases = lookup_join(pairs, model.read("businesses"), ["business_id"], "left")
    with_biases = lookup_join(
        with_biases, model.read("users"), ["user_id"], "left", skewed_like=pairs
    )
    score = (
        model.facts["mean"] + F.zeroifnull("business_bias") + F.zeroifnull("user_bias")
    )
    return with_biases.select(
        *pairs.columns, clip_to_star_range(score).alias("predicted_stars")
    )


def rating_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Fit user and business biases with one year's reviews held out, then predict that year's ratings."""
    training, held_out = split_by_year(read_table(spark, data_dir, "reviews"), year)
    model = open_store(spark, output_dir)
    train(deduplicate_ratings(training, "user_id", "business_id"), model)
    predictions = predict(
        deduplicate_ratings(held_out, "user_id", "business_id"),
        Store(spark, model.root),
    )
    return predictions.select("review_id", "stars", "predicted_stars")
