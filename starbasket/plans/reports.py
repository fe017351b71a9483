"""JSON reports on raw review and business data.

Each ``run_`` function takes explicit input and report paths. The wrapper that follows it runs the
same job on the landing tables in a data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import contains_year
from starbasket.functions.text import words
from starbasket.limits import require_at_least
from starbasket.operators.partitions import profile_partitions
from starbasket.operators.ranking import top_n_rows
from starbasket.operators.ratings import (
    sum_rating_totals,
    rating_sort_order,
    join_listing_categories,
    rating_aggregates,
)
from starbasket.operators.summary import (
    COUNT_SECTIONS,
    SUMMARY_SCHEMA,
    TOP_USERS,
    TOP_WORDS,
    build_ranked_section,
)
from starbasket.operators.words import without_stopwords
from starbasket.plans.defaults import (
    N_PARTITIONS,
    POPULARITY_THRESHOLD,
    TOP_N,
    DEFAULT_YEAR,
)
from starbasket.plans.outputs import JobResult, resolve_report_path
from starbasket.sources.json_report import JsonList, write_report
from starbasket.sources.lines import read_lines, read_stopwords
from starbasket.sources.records import (
    business_fields,
    materialize_valid_records,
    parse_json_lines,
    read_records,
    review_fields,
)
from starbasket.sources.tables import literal_struct_array, literal_table, table_path


def run_review_summary(
    spark: SparkSession,
    review_path: str,
    stopword_path: str,
    output_path: str,
    year: int = DEFAULT_YEAR,
    n_users: int = TOP_N,
    n_words: int = TOP_N,
) -> JobResult:
    """Report total reviews (A), reviews in ``year`` (B), distinct users (C), top users (D) and top words (E)."""
    require_at_least(0, n_users=n_users, n_words=n_words)
    parsed = parse_json_lines(
        read_lines(spark, review_path), review_fields("user_id", "date", "text")
    )
    # Emit each review's user ID followed by its words to compute all counts in one scan and one shuffle.
    labels = F.concat(F.array("user_id"), F.coalesce(words(), F.array()))
    counts, skipped_lines = materialize_valid_records(
        parsed.withColumn("in_year", contains_year(year))
        .select("is_record", "in_year", F.posexplode(labels).alias("position", "label"))
        .groupBy("is_record", F.expr("position = 0").alias("is_user"), "label")
        .agg(F.count("*").alias("n"), F.count_if("in_year").alias("n_in_year")),
        review_path,
        n_lines="n",
    )
    user_counts = counts.filter("is_user")
    word_counts = without_stopwords(
        counts.filter("NOT is_user").withColumn("word", F.col("label")),
        read_stopwords(spark, stopword_path),
    )
    totals = (
        user_counts.agg(F.sum("n"), F.sum("n_in_year"), F.count("*"))
        .toDF(*COUNT_SECTIONS)
        .fillna(0)
    )
    sections = (
        totals.unpivot([], list(COUNT_SECTIONS), "section", "n")
        .selectExpr("section", "1 AS rank", "NULL AS label", "n")
        .union(build_ranked_section(TOP_USERS, user_counts, n_users))
        .union(build_ranked_section(TOP_WORDS, word_counts, n_words))
    )

    rows = sorted(sections.collect(), key=lambda row: (row.section, row.rank))
    report = {row.section: row.n for row in rows if row.section in COUNT_SECTIONS}
    report[TOP_USERS] = [[row.label, row.n] for row in rows if row.section == TOP_USERS]
    report[TOP_WORDS] = [row.label for row in rows if row.section == TOP_WORDS]
    write_report(spark, output_path, report)
    return JobResult(literal_table(spark, rows, SUMMARY_SCHEMA), skipped_lines)


def review_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the raw reviews: counts, top users and top words."""
    input_paths = table_path(data_dir, "review_lines"), table_path(
        data_dir, "stopword_lines"
    )
    return run_review_summary(
        spark, *input_paths, resolve_report_path(spark, output_dir)
    ).rows


def run_top_categories(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    n: int = TOP_N,
) -> JobResult:
    """Report the top n categories by mean star rating as [category, mean] pairs."""
    require_at_least(0, n=n)
    parsed = parse_json_lines(
        read_lines(spark, review_path), review_fields("business_id", "stars")
    )
    totals, skipped_reviews = materialize_valid_records(
        parsed.groupBy("is_record", "business_id").agg(
            F.count("*").alias("n_lines"), *rating_aggregates()
        ),
        review_path,
        n_lines="n_lines",
    )
    listing, skipped_listings = read_records(
        spark, business_path, business_fields("business_id", "categories")
    )
    ratings = sum_rating_totals(
        join_listing_categories(totals.filter("n_ratings > 0"), listing), ["category"]
    )
    top_categories = top_n_rows(ratings, rating_sort_order(), n).select(
        "rank", "category", "n_ratings", "avg_stars"
    )
    rows = sorted(top_categories.collect())
    write_report(
        spark, output_path, {"result": [[row.category, row.avg_stars] for row in rows]}
    )
    return JobResult(
        literal_table(spark, rows, top_categories.schema.toDDL()),
        skipped_reviews + skipped_listings,
    )


def top_categories_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank categories by mean star rating using the raw business listing and reviews."""
    input_paths = table_path(data_dir, "review_lines"), table_path(
        data_dir, "business_lines"
    )
    return run_top_categories(
        spark, *input_paths, resolve_report_path(spark, output_dir)
    ).rows


def run_popular_businesses(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    n: int = POPULARITY_THRESHOLD,
    n_partitions: int | None = None,
) -> JobResult:
    """Report businesses with more than n reviews, and the row count of each partition.

    If ``n_partitions`` is set, the result is hash-partitioned by business ID; otherwise it keeps Spark's
    default partitioning. Only aggregated counts are shuffled, so a hot business key contributes one row.
    """
    if n_partitions is not None:
        require_at_least(1, n_partitions=n_partitions)
    parsed = parse_json_lines(
        read_lines(spark, review_path), review_fields("business_id")
    )
    counts, skipped_lines = materialize_valid_records(
        parsed.groupBy("is_record", "business_id").agg(F.count("*").alias("n_reviews")),
        review_path,
        n_lines="n_reviews",
    )
    popular = counts.filter(F.col("n_reviews") > n)
    if n_partitions is not None:
        popular = popular.repartition(n_partitions, "business_id")
    popular, partition_sizes = profile_partitions(popular)
    if not any(partition_sizes):
        # Spark optimizes away empty results, including their partitions.
        partition_sizes = [0] * (n_partitions or 1)

    result = to_popular_json_list(popular)
    write_report(
        spark,
        output_path,
        {
            "n_partitions": len(partition_sizes),
            "n_items": partition_sizes,
            "result": result,
        },
    )
    rows = popular.select(
        "business_id",
        "n_reviews",
        F.lit(len(partition_sizes)).alias("n_partitions"),
        "partition_id",
        F.get(literal_struct_array(zip(partition_sizes), "n bigint"), "partition_id")[
            "n"
        ].alias("n_items"),
    )
    return JobResult(rows, skipped_lines)


def to_popular_json_list(popular: DataFrame) -> JsonList:
    """Convert materialized rows to a JSON list of ``[business_id, n_reviews]`` pairs, sorted by business ID."""
    pair = F.expr(
        "to_json(array(CAST(business_id AS variant), CAST(n_reviews AS variant)))"
    )
    return JsonList(popular, pair, position=F.array("business_id"))


def popular_businesses_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report popular businesses from the raw reviews using the default partitioning."""
    review_path = table_path(data_dir, "review_lines")
    return run_popular_businesses(
        spark, review_path, resolve_report_path(spark, output_dir)
    ).rows


def popular_businesses_repartitioned_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int = N_PARTITIONS,
) -> DataFrame:
    """Report popular businesses from the raw reviews using ``n_partitions`` hash partitions."""
    review_path = table_path(data_dir, "review_lines")
    report_path = resolve_report_path(spark, output_dir)
    return run_popular_businesses(
        spark, review_path, report_path, n_partitions=n_partitions
    ).rows
