"""Jobs that merge incoming reviews and businesses into the stored tables, then publish outputs from the result.

The merged tables are staged in the hidden ``_merged`` subfolder of the output folder. A restart reuses
them as long as the four inputs are unchanged, so all outputs reflect the same snapshot.
"""

import logging
import posixpath
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import contains_year
from starbasket.operators.listings import reviews_by_state
from starbasket.operators.merge import latest_per_key
from starbasket.operators.ratings import rating_sort_order, aggregate_category_ratings
from starbasket.operators.summary import COUNT_SECTIONS, TOP_USERS, TOP_WORDS
from starbasket.operators.words import count_words, most_used_first
from starbasket.plans.defaults import (
    POPULARITY_THRESHOLD,
    BASKET_SIZE_THRESHOLD,
    QUALIFIED_SUPPORT,
    DEFAULT_STATE,
    TOP_N,
    DEFAULT_YEAR,
)
from starbasket.plans.itemset_reports import (
    CANDIDATES_DIR,
    run_qualified_itemsets,
    run_report_check,
)
from starbasket.plans.outputs import JobResult, resolve_output_folder
from starbasket.plans.reports import to_popular_json_list
from starbasket.plans.upserts import UPSERT_TARGETS
from starbasket.sources.extracts import (
    EXTRACT,
    open_extract,
    read_extract,
    write_extract,
)
from starbasket.sources.files import Location
from starbasket.sources.json_report import write_report
from starbasket.sources.lines import read_lines, read_stopword_table
from starbasket.sources.records import parse_json_lines
from starbasket.sources.scratch import materialize, materialize_with_metrics
from starbasket.sources.store import Store
from starbasket.sources.tables import (
    literal_table,
    get_path_versions,
    read_table,
    table_path,
    get_table_versions,
)

log = logging.getLogger(__name__)


class MergedTables(NamedTuple):
    """The merged tables. ``sources`` identifies the input versions they were built from."""

    reviews: DataFrame
    businesses: DataFrame
    sources: list
    skipped_lines: int


def _merged(
    spark: SparkSession,
    data_dir: str,
    review_path: str,
    business_path: str,
    output_path: str,
) -> MergedTables:
    input_paths = {"reviews": review_path, "businesses": business_path}
    source_versions = get_path_versions(
        spark,
        *(table_path(data_dir, table) for table in input_paths),
        *input_paths.values(),
    )
    store = Store(spark, f"{output_path}/_merged")
    if not store.has_facts(sources=source_versions):
        with store.publishing(sources=source_versions, skipped_lines=0):
            for table, path in input_paths.items():
                fields, key, merge = UPSERT_TARGETS[table]
                parsed = parse_json_lines(read_lines(spark, path), fields).select(
                    *fields, "arrival"
                )
                parsed, metrics = materialize_with_metrics(
                    parsed, skipped=F.count_if(F.isnull(key))
                )
                store.facts["skipped_lines"] += metrics["skipped"]
                updates = latest_per_key(parsed, key, list(fields))
                store.replace(
                    table, merge(read_table(spark, data_dir, table), updates, key)
                )
    log.info(
        "skipped %d delivered lines that are no record with an id",
        store.facts["skipped_lines"],
    )
    return MergedTables(
        store.read("reviews"),
        store.read("businesses"),
        source_versions,
        store.facts["skipped_lines"],
    )


def _update_extract(
    merged: MergedTables, state: str, path: str, as_file: bool = False
) -> None:
    metadata = {"sources": merged.sources, "state": state}
    extract = open_extract(merged.reviews.sparkSession, path)
    if extract.facts != metadata or not extract.has_content():
        write_extract(
            reviews_by_state(merged.reviews, merged.businesses, state),
            path,
            as_file,
            **metadata,
        )


def _get_pre_merge_pairs(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Build the extract from the stored tables, deduplicated for consistency with the merged tables."""
    reviews = (
        read_table(spark, data_dir, "reviews")
        .select("review_id", "user_id", "business_id")
        .distinct()
    )
    return reviews_by_state(
        reviews, read_table(spark, data_dir, "businesses").distinct(), state
    )


def run_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    review_path: str,
    business_path: str,
    output_path: str,
    state: str = DEFAULT_STATE,
) -> JobResult:
    """Refresh one state's CSV extract at the output path, and count each pair before and after the merge.

    The pre-merge extract stays readable at that path until the post-merge extract replaces it.
    """
    before = materialize(_get_pre_merge_pairs(spark, data_dir, state))
    if not open_extract(spark, output_path).has_content():
        write_extract(before, output_path)
    merged = _merged(
        spark,
        data_dir,
        review_path,
        business_path,
        _get_staging_folder(spark, output_path),
    )
    _update_extract(merged, state, output_path)

    pair_keys = ["user_id", "business_id"]
    combined = before.selectExpr(*pair_keys, "true AS is_old").union(
        read_extract(spark, output_path).selectExpr(*pair_keys, "false")
    )
    counts = combined.groupBy(*pair_keys).agg(
        F.expr("count_if(is_old) AS n_before"),
        F.expr("count_if(NOT is_old) AS n_after"),
    )
    return JobResult(counts, merged.skipped_lines)


def _get_staging_folder(spark: SparkSession, output_path: str) -> str:
    """Return the staging folder: the output path itself, or a hidden sibling folder if the output is a file."""
    folder, name = posixpath.split(output_path)
    return (
        posixpath.join(folder, f"_{name}_stages")
        if Location(spark, output_path).is_file()
        else output_path
    )


def state_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Apply incoming reviews and businesses to one state's extract, and show which pairs were added or removed."""
    inputs = table_path(data_dir, "review_lines"), table_path(
        data_dir, "business_lines"
    )
    return run_extract_refresh(
        spark, data_dir, *inputs, resolve_output_folder(spark, output_dir), state
    ).rows


def run_report_recheck(
    spark: SparkSession,
    data_dir: str,
    review_path: str,
    business_path: str,
    extract_path: str,
    report_path: str,
    state: str = DEFAULT_STATE,
    k: int = BASKET_SIZE_THRESHOLD,
    support: int = QUALIFIED_SUPPORT,
) -> JobResult:
    """Report one state's frequent itemsets, refresh its single-file extract, and validate the report against it.

    The report reflects the pre-merge tables. If a completed report exists for the same tables and thresholds,
    a restart skips mining and does not restore the pre-merge extract.
    """
    fingerprint = [
        get_table_versions(spark, data_dir, "reviews", "businesses"),
        state,
        k,
        support,
    ]
    report_store = Store(spark, f"{_get_staging_folder(spark, extract_path)}/_report")
    if not report_store.has_facts(
        subject=fingerprint, report=get_path_versions(spark, report_path)
    ):
        if open_extract(spark, extract_path).facts != {"subject": fingerprint}:
            write_extract(
                _get_pre_merge_pairs(spark, data_dir, state),
                extract_path,
                as_file=True,
                subject=fingerprint,
            )
        staging_dir = _get_staging_folder(spark, extract_path)
        run_qualified_itemsets(
            spark,
            extract_path,
            report_path,
            k,
            support,
            work_path=f"{staging_dir}/{CANDIDATES_DIR}",
        )
        with Store(spark, f"{staging_dir}/_report").publishing(
            subject=fingerprint, report=get_path_versions(spark, report_path)
        ):
            log.info("published %s", report_path)
    merged = _merged(
        spark,
        data_dir,
        review_path,
        business_path,
        _get_staging_folder(spark, extract_path),
    )
    _update_extract(merged, state, extract_path, as_file=True)
    return JobResult(
        run_report_check(spark, report_path, extract_path, k, support),
        merged.skipped_lines,
    )


def itemset_report_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show whether each reported itemset is still frequent after the merge, and which minimal ones the report lacks.

    Writes ``extract.csv`` and ``report.json`` to the output folder.
    """
    root = resolve_output_folder(spark, output_dir)
    inputs = table_path(data_dir, "review_lines"), table_path(
        data_dir, "business_lines"
    )
    return run_report_recheck(
        spark, data_dir, *inputs, f"{root}/{EXTRACT}.csv", f"{root}/report.json"
    ).rows


def delivery_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_path: str | None = None,
    state: str = DEFAULT_STATE,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Merge incoming records into the stored tables, and publish all reports from the same snapshot.

    Writes ``summary.json``, ``categories.json``, ``popular.json`` and ``itemsets.json`` to the output folder,
    plus the CSV folder ``extract`` unless ``extract_path`` overrides its location. Returns the report metrics
    as rows of ``section``, ``label`` and ``value``.
    """
    root = resolve_output_folder(spark, output_dir)
    inputs = table_path(data_dir, "review_lines"), table_path(
        data_dir, "business_lines"
    )
    merged = _merged(spark, data_dir, *inputs, root)
    extract_path = extract_path or f"{root}/{EXTRACT}"
    _update_extract(merged, state, extract_path)

    stages = [
        (
            "summary",
            "summary.json",
            partial(
                _write_summary_report,
                merged.reviews,
                read_stopword_table(spark, data_dir),
                year,
            ),
        ),
        ("category", "categories.json", partial(_write_category_report, merged)),
        ("popular", "popular.json", partial(_write_popularity_report, merged.reviews)),
        (
            "itemset",
            "itemsets.json",
            lambda path: run_qualified_itemsets(spark, extract_path, path).drop("size"),
        ),
    ]
    store = Store(spark, f"{root}/_reports")
    result = literal_table(spark, [], "section string, label string, value double")
    fingerprint = [
        merged.sources,
        get_path_versions(spark, table_path(data_dir, "stopword_lines")),
        state,
        year,
    ]
    for section, file_name, run_stage in stages:
        if not (
            store.has_facts(**{section: fingerprint})
            and Location(spark, f"{root}/{file_name}").exists()
        ):
            with store.publishing(**{section: fingerprint}):
                store.replace(
                    section, run_stage(f"{root}/{file_name}").toDF("label", "value")
                )
        result = result.union(
            store.read(section).select(
                F.lit(section), "label", F.col("value").cast("double")
            )
        )
    return result


def _write_summary_report(
    reviews: DataFrame, stopwords: DataFrame, year: int, path: str
) -> DataFrame:
    user_counts, totals = materialize_with_metrics(
        reviews.groupBy("user_id").agg(
            F.count("*").alias("n"), F.count_if(contains_year(year)).alias("n_in_year")
        ),
        reviews=F.zeroifnull(F.sum("n")),
        in_year=F.zeroifnull(F.sum("n_in_year")),
        users=F.count("*"),
    )
    report = dict(
        zip(
            COUNT_SECTIONS,
            (totals[name] for name in ("reviews", "in_year", "users")),
            strict=True,
        )
    )
    report[TOP_USERS] = (
        user_counts.select("user_id", "n").orderBy(F.desc("n"), "user_id").take(TOP_N)
    )
    report[TOP_WORDS] = [
        row.word
        for row in count_words(reviews, stopwords)
        .orderBy(most_used_first())
        .take(TOP_N)
    ]
    write_report(reviews.sparkSession, path, report)
    return literal_table(
        reviews.sparkSession, totals.items(), "label string, value bigint"
    )


def _write_category_report(merged: MergedTables, path: str) -> DataFrame:
    ratings = materialize(
        aggregate_category_ratings(merged.reviews, merged.businesses).select(
            "category", "avg_stars"
        )
    )
    write_report(
        ratings.sparkSession,
        path,
        {"result": ratings.orderBy(rating_sort_order()).take(TOP_N)},
    )
    return ratings


def _write_popularity_report(reviews: DataFrame, path: str) -> DataFrame:
    counts = reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    popular = materialize(counts.filter(F.col("n_reviews") > POPULARITY_THRESHOLD))
    write_report(reviews.sparkSession, path, {"result": to_popular_json_list(popular)})
    return popular
