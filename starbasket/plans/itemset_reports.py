"""JSON reports of the candidate and frequent itemsets in a CSV of user-business pairs.

The jobs use the two-pass SON algorithm: mine each chunk independently, then verify the candidates against all baskets.
If ``work_path`` is set, the candidates are checkpointed there, and a restart on the same input skips the first pass.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.sets import canonicalize, itemset_output_columns
from starbasket.operators.baskets import (
    BUSINESSES_PER_USER,
    USERS_PER_BUSINESS,
    basket_edges,
    to_basket_items,
    filter_baskets_by_size,
    require_case,
)
from starbasket.operators.candidates import (
    SONMiner,
    revalidate_itemsets,
    validate_chunk_count,
)
from starbasket.operators.verification import TOTAL_ITEMS_SQL
from starbasket.plans.defaults import (
    CHUNK_BY_LAST_CHARACTER,
    BASKET_SIZE_THRESHOLD,
    QUALIFIED_SUPPORT,
    SUPPORT,
)
from starbasket.plans.outputs import resolve_output_folder
from starbasket.sources.extracts import read_extract_or_delivery
from starbasket.sources.json_report import JsonList, read_grouped_sets, write_report
from starbasket.sources.scratch import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
)
from starbasket.sources.store import Store
from starbasket.sources.tables import get_path_versions, table_path

# Subdirectory of a job's output where first-pass candidates are checkpointed.
CANDIDATES_DIR = "_candidates"


def run_itemsets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    case: int = BUSINESSES_PER_USER,
    support: int = SUPPORT,
    n_chunks: int | None = None,
    work_path: str | None = None,
) -> DataFrame:
    """Report frequent itemsets of businesses per user (case 1) or of users per business (case 2)."""
    require_case(case)
    validate_chunk_count(support, n_chunks)
    start_time = time.monotonic()
    miner = SONMiner(
        to_basket_items(read_extract_or_delivery(spark, input_path), case),
        support,
        n_chunks,
    )
    candidates = _run_son_passes(
        spark, miner, input_path, work_path, case=case, support=support
    )
    return _write_itemset_report(candidates, output_path, support, start_time)


def run_qualified_itemsets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = BASKET_SIZE_THRESHOLD,
    support: int = QUALIFIED_SUPPORT,
    n_chunks: int | None = None,
    work_path: str | None = None,
) -> DataFrame:
    """Report frequent business itemsets for users with more than k distinct businesses."""
    validate_chunk_count(support, n_chunks)
    start_time = time.monotonic()
    miner = SONMiner(_read_qualified_edges(spark, input_path, k), support, n_chunks)
    candidates = _run_son_passes(
        spark, miner, input_path, work_path, k=k, support=support
    )
    return _write_itemset_report(candidates, output_path, support, start_time)


def run_report_check(
    spark: SparkSession,
    report_path: str,
    input_path: str,
    k: int = BASKET_SIZE_THRESHOLD,
    support: int = QUALIFIED_SUPPORT,
) -> DataFrame:
    """Validate a report's frequent itemsets against the qualified baskets of a CSV, without mining it.

    Each reported itemset is ``confirmed`` if still frequent and ``lapsed`` otherwise. An unreported frequent itemset
    is ``missed`` if all its proper subsets are reported. With no ``missed`` rows, the report is complete.
    """
    reported = read_grouped_sets(spark, report_path, "Frequent Itemsets").select(
        canonicalize("items").alias("items")
    )
    reported = materialize(reported.filter("size(items) > 0").distinct())
    revalidated = revalidate_itemsets(
        reported, _read_qualified_edges(spark, input_path, k), support
    )
    status = (
        F.when(~F.col("is_listed"), "missed")
        .when(F.col("support") < support, "lapsed")
        .otherwise("confirmed")
    )
    return revalidated.select(
        *itemset_output_columns(), "support", status.alias("status")
    )


def _read_qualified_edges(spark: SparkSession, input_path: str, k: int) -> DataFrame:
    return materialize(
        filter_baskets_by_size(
            basket_edges(read_extract_or_delivery(spark, input_path)), k
        ).drop("n_items")
    )


def _run_son_passes(
    spark: SparkSession,
    miner: SONMiner,
    input_path: str,
    work_path: str | None,
    **settings: object,
) -> DataFrame:
    """Return materialized candidates with their support, skipping the first pass if a matching checkpoint exists."""
    if work_path is None:
        candidates, metrics = materialize_with_metrics(
            miner.candidates(), n_cells=F.expr(TOTAL_ITEMS_SQL)
        )
        return materialize(miner.verified(candidates, **metrics))
    store = Store(spark, work_path)
    job_signature = [get_path_versions(spark, input_path), settings, miner.sizes]
    if not store.has_facts(job=job_signature):
        with store.publishing(job=job_signature):
            candidates, metrics = observe_metrics(
                miner.candidates(), n_cells=F.expr(TOTAL_ITEMS_SQL)
            )
            store.replace("candidates", candidates)
            store.facts.update(metrics.get)
    return materialize(miner.verified(store.read("candidates"), store.facts["n_cells"]))


def _write_itemset_report(
    candidates: DataFrame, output_path: str, support: int, start_time: float
) -> DataFrame:
    """Write the JSON report and return its frequent itemsets."""
    frequent = candidates.filter(f"support >= {support}")
    report = {
        "Candidates": _to_json_list_by_size(candidates),
        "Frequent Itemsets": _to_json_list_by_size(frequent),
        "Runtime": round(time.monotonic() - start_time, 2),
    }
    write_report(candidates.sparkSession, output_path, report)
    return frequent.select(*itemset_output_columns(), "support")


def _to_json_list_by_size(itemsets: DataFrame) -> JsonList:
    return JsonList(
        itemsets, F.to_json("items"), position=F.col("items"), group=F.size("items")
    )


def business_sets_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the frequent business itemsets in the raw interactions."""
    return run_itemsets(
        spark,
        case=BUSINESSES_PER_USER,
        **_resolve_job_paths(spark, data_dir, output_dir),
    )


def user_sets_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the frequent user itemsets in the raw interactions."""
    return run_itemsets(
        spark,
        case=USERS_PER_BUSINESS,
        **_resolve_job_paths(spark, data_dir, output_dir),
    )


def qualified_sets_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the frequent business itemsets of qualified users in the raw interactions."""
    return run_qualified_itemsets(
        spark, **_resolve_job_paths(spark, data_dir, output_dir)
    )


def _resolve_job_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, str]:
    root = resolve_output_folder(spark, output_dir)
    input_path = table_path(data_dir, "interaction_lines")
    return {
        "input_path": input_path,
        "output_path": f"{root}/report.json",
        "work_path": f"{root}/{CANDIDATES_DIR}",
    }


def run_chunk_audit(
    spark: SparkSession, input_path: str, output_path: str, support: int = SUPPORT
) -> DataFrame:
    """Mine both basket cases in two chunks, and count candidate and frequent itemsets by chunk and size.

    Baskets are assigned to chunks by the last character of their id. Writes the reports ``case_1.json``
    and ``case_2.json`` to the output directory.
    """
    validate_chunk_count(support, 2)
    by_user, by_business = (
        _audit_case(spark, input_path, output_path, case, support)
        for case in (BUSINESSES_PER_USER, USERS_PER_BUSINESS)
    )
    return by_user.union(by_business)


def _audit_case(
    spark: SparkSession, input_path: str, output_path: str, case: int, support: int
) -> DataFrame:
    start_time = time.monotonic()
    edges = to_basket_items(read_extract_or_delivery(spark, input_path), case)
    miner = SONMiner(edges, support, 2, F.expr(CHUNK_BY_LAST_CHARACTER))
    candidates = _run_son_passes(
        spark,
        miner,
        input_path,
        f"{output_path}/{CANDIDATES_DIR}_{case}",
        support=support,
    )
    _write_itemset_report(
        candidates, f"{output_path}/case_{case}.json", support, start_time
    )
    return (
        candidates.withColumn("chunk", F.explode("chunks"))
        .groupBy(
            F.lit(case).alias("basket_case"),
            "chunk",
            F.size("items").alias("size"),
            F.lit(miner.sizes)[F.col("chunk")].cast("long").alias("n_baskets"),
        )
        .agg(
            F.count("*").alias("n_candidates"),
            F.count_if(F.size("chunks") == 1).alias("n_exclusive"),
            F.count_if(F.col("support") >= support).alias("n_frequent"),
            F.sum("support").alias("total_support"),
        )
    )


def two_pass_mining_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-chunk candidate statistics on the raw interactions for both basket cases."""
    return run_chunk_audit(
        spark,
        table_path(data_dir, "interaction_lines"),
        resolve_output_folder(spark, output_dir),
    )
