"""Predict a review's star rating from its words.

A word's weight is the average deviation from the mean rating among reviews that contain it. A review's
score sums its word weights, and a linear regression maps scores to stars. The weights are stored in a
table, so the vocabulary needs no size limit and training takes a fixed number of passes.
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
from starbasket.operators.words import distinct_words, in_vocabulary, without_stopwords
from starbasket.plans.outputs import open_store
from starbasket.sources.lines import read_stopword_table
from starbasket.sources.scratch import materialize, materialize_if_needed
from starbasket.sources.store import Store
from starbasket.sources.tables import read_table

# Smoothing pseudo-count: each word's weight is averaged over this many extra reviews rated at the mean.
DAMPING = 50


def _score(weight: Column) -> Column:
    """Sum the weights, normalized by the square root of the word count to avoid extreme scores for long reviews."""
    return (F.sum(weight) / F.sqrt(F.count("*"))).alias("score")


def train(reviews: DataFrame, stopwords: DataFrame, model: Store) -> None:
    """Train on the ``stars`` and ``text`` of the reviews, and publish the model."""
    mean = deduplicate_ratings(reviews).agg(mean_stars()).first()[0]
    review_words = distinct_words(
        deduplicate_ratings(reviews, "text"), ["review_id", "stars"]
    )
    review_words = materialize(without_stopwords(review_words, stopwords))
    residual = F.col("stars") - mean
    with model.publishing():
        word_stats = review_words.groupBy("word").agg(
            F.sum(residual).alias("total"), F.count("*").alias("n")
        )
        word_stats = model.replace("words", word_stats)
        # Fit the regression on leave-one-out weights, which exclude each review's own rating, to avoid target leakage.
        # Otherwise a rare word would appear to predict the only review that contains it.
        weight = (F.col("total") - residual) / (F.col("n") - 1 + DAMPING)
        slope, intercept = (
            in_vocabulary(review_words, word_stats.filter("n > 1"))
            .groupBy("review_id", "stars")
            .agg(_score(weight))
            .agg(F.regr_slope("stars", "score"), F.regr_intercept("stars", "score"))
            .first()
        )
        if slope is None or slope <= 0:
            slope, intercept = 0.0, mean
        model.facts.update(slope=slope, intercept=intercept)


def predict(reviews: DataFrame, model: Store) -> DataFrame:
    """Add ``predicted_stars`` to rows with a unique ``review_id`` and a ``text``."""
    reviews = materialize_if_needed(reviews)
    known_words = in_vocabulary(
        distinct_words(reviews, ["review_id"]), model.read("words")
    )
    scores = known_words.groupBy("review_id").agg(
        _score(F.col("total") / (F.col("n") + DAMPING))
    )
    stars = model.facts["intercept"] + model.facts["slope"] * F.zeroifnull("score")
    return reviews.join(scores, "review_id", "left").select(
        *reviews.columns, clip_to_star_range(stars).alias("predicted_stars")
    )


def stars_from_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Fit word weights with one year's reviews held out, then predict that year's ratings from the review text."""
    training, held_out = split_by_year(read_table(spark, data_dir, "reviews"), year)
    model = open_store(spark, output_dir)
    train(training, read_stopword_table(spark, data_dir), model)
    return predict(
        deduplicate_ratings(held_out, "text"), Store(spark, model.root)
    ).drop("text")
