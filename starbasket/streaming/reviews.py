"""Streaming jobs that incrementally update review statistics.

No job here uses a watermark, so late-arriving reviews are always counted. The trade-off is that state
grows with the number of distinct keys, which is why ``starbasket.session`` selects the RocksDB state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import extract_year_month, finite_stars, contains_year
from starbasket.operators.history import upsert_totals, append_new_keys
from starbasket.operators.ranking import top_n_rows
from starbasket.operators.ratings import aggregate_category_ratings, rating_aggregates
from starbasket.operators.summary import (
    SUMMARY_SCHEMA,
    TOP_USERS,
    ReviewCounts,
    build_count_sections,
    build_ranked_section,
)
from starbasket.operators.words import count_words, most_used_first
from starbasket.plans.defaults import POPULARITY_THRESHOLD, TOP_N, DEFAULT_YEAR
from starbasket.plans.outputs import open_store
from starbasket.sources.lines import read_stopword_table
from starbasket.sources.records import parse_json_lines, review_fields
from starbasket.sources.scratch import materialize, materialize_with_metrics
from starbasket.sources.tables import (
    repartition_if_few_row_groups,
    read_table,
    table_path,
)
from starbasket.streaming.batches import publish_batches, stream_lines, stream_table


def _get_top_candidates(
    previous_top: DataFrame, updated: DataFrame, key: str
) -> DataFrame:
    """Merge the previous top N with the updated keys. Counts only increase, so no other key can qualify."""
    candidates = previous_top.select(key, "n").union(updated.select(key, "n"))
    return candidates.groupBy(key).agg(F.max("n").alias("n"))


def stream_review_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    n_users: int = TOP_N,
) -> DataFrame:
    """Maintain the ``summary`` table: total reviews, reviews in a year, distinct users and top users.

    Each micro-batch is applied using only the users it updated, which avoids rescanning all users.
    """
    reviews = stream_table(spark, data_dir, "reviews").select(
        F.col("user_id").alias("label"), contains_year(year).alias("in_year")
    )
    store = open_store(spark, output_dir)

    def process_batch(batch: DataFrame) -> None:
        increments, metrics = materialize_with_metrics(
            batch.groupBy("label").agg(
                F.count("*").alias("n"), F.count_if("in_year").alias("n_in_year")
            ),
            n_reviews=F.zeroifnull(F.sum("n")),
            n_in_year=F.zeroifnull(F.sum("n_in_year")),
        )
        updated = upsert_totals(
            store,
            "users",
            increments.selectExpr("label", "n", "1L AS n_batches"),
            "label",
        )
        previous_counts = ReviewCounts(*store.facts.get("counts", ()))
        counts = store.facts["counts"] = ReviewCounts(
            previous_counts.n_reviews + metrics["n_reviews"],
            previous_counts.n_in_year + metrics["n_in_year"],
            previous_counts.n_users + updated.filter("n_batches = 1").count(),
        )
        previous_top = store.read("summary", if_absent=SUMMARY_SCHEMA).filter(
            F.col("section") == TOP_USERS
        )
        top_users = build_ranked_section(
            TOP_USERS, _get_top_candidates(previous_top, updated, "label"), n_users
        )
        store.replace("summary", build_count_sections(spark, counts).union(top_users))

    publish_batches(reviews, store, process_batch)
    return (
        store.read("summary")
        if "summary" in store
        else build_count_sections(spark, ReviewCounts())
    )


def stream_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Maintain the ``word_counts`` and ``top_words`` tables."""
    reviews = repartition_if_few_row_groups(
        stream_table(spark, data_dir, "reviews"), table_path(data_dir, "reviews")
    )
    store = open_store(spark, output_dir)

    def read_top_words() -> DataFrame:
        return store.read("top_words", if_absent="rank int, word string, n bigint")

    def process_batch(batch: DataFrame) -> None:
        updated = store.upsert("word_counts", batch, ["word"])
        top_words = top_n_rows(
            _get_top_candidates(read_top_words(), updated, "word"), most_used_first(), n
        )
        store.replace("top_words", top_words.select("rank", "word", "n"))

    publish_batches(
        count_words(reviews, read_stopword_table(spark, data_dir)),
        store,
        process_batch,
        "update",
    )
    return read_top_words()


def stream_monthly_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-business ``months`` aggregates, deduplicating reviews and applying late ones to their month."""
    keys = ["business_id", "month"]
    reviews = stream_table(spark, data_dir, "reviews").select(
        "review_id",
        "business_id",
        extract_year_month().alias("month"),
        finite_stars().alias("stars"),
    )
    store = open_store(spark, output_dir)

    def process_batch(batch: DataFrame) -> None:
        new_reviews = append_new_keys(store, "seen", batch, ["review_id"])
        increments = new_reviews.groupBy(*keys).agg(
            F.count("*").alias("n_reviews"), *rating_aggregates()
        )
        updated = upsert_totals(store, "totals", increments, *keys)
        averages = updated.select(
            *keys,
            "n_reviews",
            F.try_divide("sum_stars", "n_ratings").alias("avg_stars")
        )
        store.upsert("months", averages, keys)

    publish_batches(reviews, store, process_batch)
    return store.read(
        "months",
        if_absent="business_id string, month string, n_reviews bigint, avg_stars double",
    )


def stream_category_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-category ``ratings`` by joining reviews to a static businesses table.

    Each micro-batch is pre-aggregated by business before the join, which a stream-static join
    could not do for a hot key. The batch totals are then added to the stored totals.
    """
    reviews = stream_table(spark, data_dir, "reviews").select("business_id", "stars")
    businesses = read_table(spark, data_dir, "businesses").drop("state")
    store = open_store(spark, output_dir)

    def process_batch(batch: DataFrame) -> None:
        increments = aggregate_category_ratings(batch, businesses).drop("avg_stars")
        updated = upsert_totals(store, "totals", increments, "category")
        averages = updated.selectExpr(
            "category", "n_ratings", "sum_stars / n_ratings AS avg_stars"
        )
        store.upsert("ratings", averages, ["category"])

    publish_batches(reviews, store, process_batch)
    return store.read(
        "ratings", if_absent="category string, n_ratings bigint, avg_stars double"
    )


def stream_popular_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_path: str | None = None,
    n: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Stream raw review files and maintain the ``popular`` table of businesses with more than n reviews.

    Lines that are not a single JSON object go to ``quarantine``. The running ``counts`` table is in the
    same store, so each batch is parsed once and its counts and malformed lines are committed together.
    """
    lines = stream_lines(spark, delivery_path or table_path(data_dir, "review_lines"))
    parsed = parse_json_lines(lines, review_fields("business_id")).selectExpr(
        "business_id",
        "if(is_record, NULL, struct(file_name, line_id, line)) AS skipped",
    )
    store = open_store(spark, output_dir)

    def process_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        store.append(
            "quarantine", batch.filter("skipped IS NOT NULL").select("skipped.*")
        )
        increments = (
            batch.filter("skipped IS NULL")
            .groupBy("business_id")
            .agg(F.count("*").alias("n_reviews"))
        )
        updated = upsert_totals(store, "counts", increments, "business_id")
        store.upsert("popular", updated.filter(F.col("n_reviews") > n), ["business_id"])

    publish_batches(parsed, store, process_batch)
    return store.read("popular", if_absent="business_id string, n_reviews bigint")
