"""Test that each model beats its naive baseline on held-out data, without data leakage."""

import math
from collections import Counter, defaultdict
from hashlib import md5
from statistics import fmean

import pytest

from starbasket.models.category_votes import category_prediction
from starbasket.models.neighbours import business_recommendations
from starbasket.models.rating_bias import rating_prediction
from starbasket.models.word_sentiment import stars_from_text
from tests.compare import assert_same_rows, rows_of
from tests.tables import make_edge_case_tables, read_rows, write_tables

parametrize_rating_models = pytest.mark.parametrize(
    "job", [rating_prediction, stars_from_text]
)


def is_held_out(review: tuple) -> bool:
    return "2019" in (review[4] or "")


def read_rated_reviews(data_dir: str) -> set[tuple]:
    return {
        review
        for review in read_rows(data_dir, "reviews")
        if review[3] and 1 <= review[3] <= 5
    }


@parametrize_rating_models
def test_rating_rmse_beats_training_mean_baseline(spark, sample_dir, job):
    training_mean = fmean(
        review[3]
        for review in read_rated_reviews(sample_dir)
        if not is_held_out(review)
    )
    rows = rows_of(job(spark, sample_dir))
    rmse = math.sqrt(fmean((stars - predicted) ** 2 for _, stars, predicted in rows))
    assert rmse <= 0.9 * math.sqrt(
        fmean((stars - training_mean) ** 2 for _, stars, _ in rows)
    )


@parametrize_rating_models
def test_predicts_all_held_out_ratings_without_label_leakage(
    spark, strained, awkward_dir, tmp_path, job
):
    predictions_df = job(spark, awkward_dir)
    rows = rows_of(predictions_df)
    assert sorted(row[:2] for row in rows) == sorted(
        (r[0], r[3]) for r in read_rated_reviews(awkward_dir) if is_held_out(r)
    )
    assert all(1 <= row[2] <= 5 for row in rows)

    tables = make_edge_case_tables()
    tables["reviews"] = [
        (*r[:3], 6 - r[3], *r[4:]) if r[3] and is_held_out(r) else r
        for r in tables["reviews"]
    ]
    assert_same_rows(
        job(strained, write_tables(tmp_path, **tables)).drop("stars"),
        predictions_df.drop("stars"),
    )


def get_validated_recommendations(spark, data_dir: str) -> tuple[dict, dict]:
    """Validate each user's recommendations and return them along with the training baskets."""
    training_baskets = defaultdict(set)
    recommendations = defaultdict(list)
    for review in read_rows(data_dir, "reviews"):
        if None not in review[1:3] and not is_held_out(review):
            training_baskets[review[1]].add(review[2])
    for user, rank, business in sorted(
        rows_of(business_recommendations(spark, data_dir))
    ):
        recommendations[user].append(business)
        assert rank == len(recommendations[user])

    all_businesses = set().union(*training_baskets.values())
    assert recommendations.keys() == {
        user
        for user, basket in training_baskets.items()
        if len(basket) > 10 and basket != all_businesses
    }
    for user, recommended in recommendations.items():
        unseen = all_businesses - training_baskets[user]
        assert (
            len(recommended)
            == len(unseen.intersection(recommended))
            == min(10, len(unseen))
        )
    return recommendations, training_baskets


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommendations, training_baskets = get_validated_recommendations(spark, sample_dir)
    held_out_pairs = {
        review[1:3]
        for review in read_rows(sample_dir, "reviews")
        if is_held_out(review)
    }
    user_counts = Counter(
        business for basket in training_baskets.values() for business in basket
    )
    ranking = sorted(
        user_counts, key=lambda business: (-user_counts[business], business)
    )
    baseline = {
        user: [
            business for business in ranking if business not in training_baskets[user]
        ][:10]
        for user in recommendations
    }

    def count_hits(predictions: dict) -> int:
        return sum(
            (user, business) in held_out_pairs
            for user in predictions
            for business in predictions[user]
        )

    assert count_hits(recommendations) > 1.5 * count_hits(baseline)


def test_recommendations_ignore_held_out_reviews(
    spark, strained, awkward_dir, tmp_path
):
    training = [
        review
        for review in make_edge_case_tables()["reviews"]
        if not is_held_out(review)
    ]
    assert get_validated_recommendations(
        spark, awkward_dir
    ) == get_validated_recommendations(
        strained, write_tables(tmp_path, reviews=training)
    )


def get_splits_and_categories(data_dir: str) -> tuple[dict, dict]:
    categories = defaultdict(set)
    for business, names, _ in read_rows(data_dir, "businesses"):
        categories[business].update([] if names is None else names.split(", "))

    def assign_split(business: str) -> str:
        if not categories[business]:
            return "missing"
        return (
            "held_out" if md5(business.encode()).hexdigest()[0] in "012" else "training"
        )

    reviewed = {review[2] for review in read_rows(data_dir, "reviews") if review[5]}
    return {
        business: assign_split(business) for business in reviewed & categories.keys()
    }, categories


def test_category_predictions_beat_majority_class_baseline(spark, sample_dir):
    splits, categories = get_splits_and_categories(sample_dir)
    training_counts = Counter(
        name
        for business in splits
        if splits[business] == "training"
        for name in categories[business]
    )
    rows = rows_of(category_prediction(spark, sample_dir))
    assert all(predicted in training_counts for *_, predicted in rows)

    held_out = [
        (categories[business], predicted)
        for business, split, predicted in rows
        if split == "held_out"
    ]
    baseline = fmean(
        training_counts.most_common(1)[0][0] in labels for labels, _ in held_out
    )
    assert (
        fmean(predicted in labels for labels, predicted in held_out) >= baseline + 0.4
    )


def test_category_predictions_ignore_held_out_labels(
    spark, strained, awkward_dir, tmp_path
):
    splits, _ = get_splits_and_categories(awkward_dir)
    rows = rows_of(category_prediction(spark, awkward_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        entry for entry in splits.items() if entry[1] != "training"
    )

    tables = make_edge_case_tables()
    tables["businesses"] = [
        (business, "Changed" if splits.get(business) == "held_out" else names, state)
        for business, names, state in tables["businesses"]
    ]
    assert (
        rows_of(category_prediction(strained, write_tables(tmp_path, **tables))) == rows
    )


@pytest.mark.parametrize(
    "job",
    [rating_prediction, stars_from_text, business_recommendations, category_prediction],
)
def test_models_handle_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
