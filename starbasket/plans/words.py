"""Word statistics for the reviews table, excluding stopwords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.sets import sorted_pair_columns
from starbasket.functions.text import words
from starbasket.operators.baskets import basket_count, item_supports
from starbasket.operators.listings import explode_business_categories
from starbasket.operators.pairs import frequent_pairs_in_arrays
from starbasket.operators.ranking import top_n_per_group
from starbasket.operators.skew import lookup_join
from starbasket.operators.words import count_words, most_used_first, without_stopwords
from starbasket.plans.defaults import SUPPORT, TOP_N
from starbasket.sources.lines import read_stopword_table
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import read_review_texts, read_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's total occurrences and the reviews that contain it."""
    # Sorting a review's words makes duplicates adjacent, so one aggregation produces both counts.
    occurrences = (
        read_review_texts(spark, data_dir)
        .select(F.sort_array(words()).alias("words"))
        # With a non-outer explode, Spark would tokenize each text two more times to filter out empty arrays.
        .selectExpr("words", "posexplode_outer(words) AS (position, word)")
        .filter("word IS NOT NULL")
        .selectExpr(
            "word", "position = 0 OR word != get(words, position - 1) AS is_first"
        )
    )
    return (
        without_stopwords(occurrences, read_stopword_table(spark, data_dir))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.count_if("is_first").alias("n_reviews"))
    )


def top_words_by_stars(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the n most frequent words for each integer rating from 1 to 5."""
    rated_reviews = read_review_texts(spark, data_dir).filter(
        "stars IN (1, 2, 3, 4, 5)"
    )
    counts = count_words(
        rated_reviews.selectExpr("int(stars) AS stars", "text"),
        read_stopword_table(spark, data_dir),
        by=["stars"],
    )
    return top_n_per_group(counts, ["stars"], most_used_first(), n).select(
        "stars", "rank", "word", "n"
    )


def top_words_by_category(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the n most frequent words in each category's reviews.

    Counts are pre-aggregated by business, so each review is tokenized once regardless of the number of categories.
    """
    reviews = read_review_texts(spark, data_dir)
    counts_by_business = count_words(
        reviews, read_stopword_table(spark, data_dir), by=["business_id"]
    )
    categories = explode_business_categories(read_table(spark, data_dir, "businesses"))
    counts = (
        lookup_join(
            counts_by_business, categories, ["business_id"], skewed_like=reviews
        )
        .groupBy("category", "word")
        .agg(F.sum("n").alias("n"))
    )
    return top_n_per_group(counts, ["category"], most_used_first(), n).select(
        "category", "rank", "word", "n"
    )


def frequent_word_pairs(
    spark: SparkSession, data_dir: str, support: int = SUPPORT, per_mille: int = 1
) -> DataFrame:
    """Find co-occurring word pairs that meet both the absolute and relative (per 1,000 reviews) support thresholds.

    The threshold scales with the review count, which keeps the number of frequent words small as the data grows.
    """
    stopwords = read_stopword_table(spark, data_dir)
    reviews = (
        read_table(spark, data_dir, "reviews").select("review_id", "text").distinct()
    )
    baskets = reviews.select(F.monotonically_increasing_id(), F.array_distinct(words()))
    baskets = materialize(baskets.toDF("basket", "items"))
    filtered_words = without_stopwords(
        baskets.selectExpr("basket", "explode(items) AS word"), stopwords
    )
    edges = filtered_words.withColumnRenamed("word", "item")

    support = max(
        support, (basket_count(edges).first().n_baskets * per_mille + 999) // 1000
    )
    pairs = frequent_pairs_in_arrays(baskets, item_supports(edges, support), support)
    return pairs.select(*sorted_pair_columns("word_a", "word_b"), "support")
