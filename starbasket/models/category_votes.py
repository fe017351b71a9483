"""Predict a business's category from the words in its reviews.

Each word votes for the category whose probability it raises most above the prior, weighted by that
gain. A business is assigned the category with the highest vote score. With one vote per word,
prediction takes a single join regardless of the number of categories.

A business's words are shuffled as arrays and only exploded inside tasks of bounded size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.operators.listings import explode_business_categories
from starbasket.operators.ranking import top_n_per_group
from starbasket.operators.skew import (
    repartition_for_expansion,
    lookup_join,
    split_off_hot_keys,
)
from starbasket.operators.words import word_occurrences
from starbasket.plans.outputs import open_store
from starbasket.sources.scratch import materialize, materialize_with_metrics
from starbasket.sources.store import Store
from starbasket.sources.tables import read_table

# Smoothing pseudo-count: a word's gain is averaged over this many extra businesses with zero gain.
DAMPING = 10

# Businesses whose id's MD5 hash starts with one of these hex digits are held out for evaluation.
HOLDOUT_DIGITS = ("0", "1", "2")

# The words of a business with very many reviews (a hot key) are hash-bucketed into this many rows.
HOT_BUSINESS_ROWS = 1_024


def business_words(reviews: DataFrame) -> DataFrame:
    """Return rows of ``business_id`` and ``words``.

    Words are deduplicated across a business's rows, so heavily reviewed businesses get no extra weight.
    """
    texts = reviews.filter("business_id IS NOT NULL").select("business_id", "text")
    regular_texts, hot_texts = split_off_hot_keys(texts, ["business_id"])
    word_set = F.collect_set("word").alias("words")
    regular_words = (
        word_occurrences(
            repartition_for_expansion(regular_texts, "business_id"), ["business_id"]
        )
        .groupBy("business_id")
        .agg(word_set)
    )
    if hot_texts is None:
        return regular_words
    hot_words = word_occurrences(hot_texts, ["business_id"]).distinct()
    hot_buckets = hot_words.groupBy(
        "business_id", F.pmod(F.xxhash64("word"), F.lit(HOT_BUSINESS_ROWS))
    ).agg(word_set)
    return regular_words.union(hot_buckets.select("business_id", "words"))


def train(words: DataFrame, labels: DataFrame, model: Store) -> None:
    """Train on business words and distinct (``business_id``, ``category``) labels, and publish the model."""
    labelled_ids = labels.select("business_id").distinct()
    prior = F.count("*") / labelled_ids.agg(F.count("*")).scalar()
    priors, metrics = materialize_with_metrics(
        labels.groupBy("category").agg(prior.alias("share")),
        fallback=F.expr("min(struct(-share, category)).category"),
    )
    categories = labels.groupBy("business_id").agg(
        F.collect_list("category").alias("categories")
    )
    # Append a null category to also count the total number of businesses that use each word.
    counts = materialize(
        repartition_for_expansion(
            materialize(lookup_join(words, categories, ["business_id"])),
            "business_id",
            "words",
        )
        .selectExpr(
            "explode(array_append(categories, string(NULL))) AS category", "words"
        )
        .selectExpr("explode(words) AS word", "category")
        .groupBy("word", "category")
        .count()
    )
    word_counts = counts.filter("category IS NULL").selectExpr("word", "count AS n")
    cooccurrences = counts.filter("category IS NOT NULL")

    stats = lookup_join(
        lookup_join(cooccurrences, priors, ["category"]),
        word_counts,
        ["word"],
        skewed_like=cooccurrences,
    )
    gains = stats.selectExpr(
        "word", "category", f"(count - n * share) / (n + {DAMPING}) AS gain"
    )
    votes = top_n_per_group(
        gains.filter("gain > 0"), ["word"], [F.desc("gain"), "category"], 1
    )
    with model.publishing(**metrics):
        model.replace("votes", votes.drop("rank"))


def predict(businesses: DataFrame, words: DataFrame, model: Store) -> DataFrame:
    """Add ``predicted_category`` per ``business_id``, falling back to the most common one if no word has a vote."""
    target_words = materialize(
        lookup_join(words, businesses.select("business_id"), ["business_id"])
    )
    scores = (
        lookup_join(
            target_words.selectExpr("business_id", "explode(words) AS word"),
            model.read("votes"),
            ["word"],
        ).groupBy("business_id", "category")
        # Square the gains so a few predictive words outweigh many weak ones. Decimal sums are order-independent.
        .agg(F.expr("sum(CAST(gain * gain AS decimal(8, 7)))").alias("strength"))
    )
    top_categories = top_n_per_group(
        scores, ["business_id"], [F.desc("strength"), "category"], 1
    )
    category = F.coalesce("category", F.lit(model.facts["fallback"]))
    return businesses.join(top_categories, "business_id", "left").select(
        *businesses.columns, category.alias("predicted_category")
    )


def category_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a category for reviewed businesses that lack one, and for a held-out evaluation set."""
    businesses = read_table(spark, data_dir, "businesses")
    reviews = read_table(spark, data_dir, "reviews")
    ids_with_text = reviews.filter("text != ''").select("business_id").distinct()
    role = (
        F.when(F.count("categories") == 0, "missing")
        .when(F.substring(F.md5("business_id"), 1, 1).isin(*HOLDOUT_DIGITS), "held_out")
        .otherwise("training")
    )
    roles = materialize(
        businesses.groupBy("business_id")
        .agg(role.alias("role"))
        .join(ids_with_text, "business_id")
    )
    words = materialize(business_words(reviews))

    training_ids = roles.filter("role = 'training'").select("business_id")
    model = open_store(spark, output_dir)
    train(
        words,
        materialize(
            lookup_join(
                explode_business_categories(businesses), training_ids, ["business_id"]
            )
        ),
        model,
    )
    return predict(roles.filter("role != 'training'"), words, Store(spark, model.root))
