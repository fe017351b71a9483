"""A versioned store of user baskets that can reproduce the input of any earlier mining run.

Version 0 is a stored table of pairs, and each ingested CSV file adds a version. Baskets are append-only, so each
edge is written once, with the ``version`` that introduced it, and reading a version is a filter on that column.
Edges are bucketed by user, so ingesting or looking up a few users reads only their buckets.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.operators.baskets import (
    basket_edges,
    collect_basket_items,
    basket_sizes,
    to_basket_items,
)
from starbasket.operators.history import BasketHistory
from starbasket.operators.ranking import with_running_total
from starbasket.operators.skew import lookup_join
from starbasket.plans.outputs import JobResult, resolve_output_folder
from starbasket.sources.lines import read_lines
from starbasket.sources.records import parse_pair_lines
from starbasket.sources.scratch import materialize, materialize_with_metrics
from starbasket.sources.store import Store
from starbasket.sources.tables import SCHEMAS, literal_table, table_path

log = logging.getLogger(__name__)

_FILES_SCHEMA = "file_name string, version int"


def run_basket_delivery(
    spark: SparkSession,
    stored_path: str,
    input_path: str,
    output_path: str,
    max_files: int | None = None,
) -> JobResult:
    """Ingest unprocessed CSV files into a basket store and return each version's additions per basket.

    The first run stores the Parquet pairs at ``stored_path`` as version 0. Files are identified by name and versioned
    in arrival order. A run ingests at most ``max_files`` and commits them together, so a redelivered file, or one
    from an interrupted run, is applied exactly once. The skipped line count is cumulative over all ingested files.
    """
    if max_files is not None:
        require_at_least(0, max_files=max_files)
    store = Store(spark, output_path)
    if "baskets" not in store:
        initial_edges = basket_edges(
            spark.read.schema(SCHEMAS["interactions"]).parquet(stored_path)
        )
        with store.publishing(last_version=0, skipped_lines=0):
            _append_basket_edges(store, initial_edges.withColumn("version", F.lit(0)))

    lines = read_lines(spark, input_path, costly_to_parse=False)
    files, file_metrics = materialize_with_metrics(
        _select_pending_files(store, lines, max_files), last_version=F.max("version")
    )
    if file_metrics["last_version"]:
        parsed = parse_pair_lines(lookup_join(lines, files, ["file_name"])).select(
            "user_id", "business_id", "version"
        )
        pairs, parse_metrics = materialize_with_metrics(
            parsed, skipped=F.count_if(F.isnull("user_id"))
        )
        with store.publishing(
            **file_metrics,
            skipped_lines=store.facts["skipped_lines"] + parse_metrics["skipped"],
        ):
            store.append("files", files)
            edges = to_basket_items(pairs, keep=["version"]).groupBy("basket", "item")
            _append_basket_edges(store, edges.agg(F.min("version").alias("version")))
    log.info(
        "the baskets are at version %(last_version)d; %(skipped_lines)d lines were no pair",
        store.facts,
    )
    return JobResult(store.read("additions"), store.facts["skipped_lines"])


def _select_pending_files(
    store: Store, lines: DataFrame, max_files: int | None
) -> DataFrame:
    input_files = lines.groupBy("file_name").agg(F.min("arrival").alias("arrival"))
    pending = input_files.join(
        store.read("files", if_absent=_FILES_SCHEMA), "file_name", "left_anti"
    )
    ranked = with_running_total(
        pending.withColumn("queue", F.lit(0)), ["queue"], ["arrival"]
    )
    selected = (
        ranked if max_files is None else ranked.filter(F.col("running") <= max_files)
    )
    return selected.selectExpr(
        "file_name", f"int(running + {store.facts['last_version']}) AS version"
    )


def _append_basket_edges(store: Store, edges: DataFrame) -> None:
    history = BasketHistory(store, "baskets")
    new_edges = history.unseen(edges)
    additions = collect_basket_items(new_edges, ["version"]).withColumnsRenamed(
        {"items": "added", "n_items": "n_added"}
    )
    n_items = F.sum("n_added").over(Window.partitionBy("basket").orderBy("version"))
    if history.n_edges():
        additions = lookup_join(
            additions,
            materialize(basket_sizes(history.of_baskets(new_edges))),
            ["basket"],
            "left",
        )
        n_items += F.zeroifnull("n_items")
    user_id = F.col("basket").alias("user_id")
    store.append(
        "additions",
        additions.select(
            "version", user_id, "added", "n_added", n_items.alias("n_items")
        ),
    )
    history.add(new_edges)


def run_basket_lookup(
    spark: SparkSession,
    store_path: str,
    version: int | None = None,
    user_ids: Sequence[str] = (),
) -> DataFrame:
    """Return the user-business pairs as of ``version`` (latest by default), optionally filtered to ``user_ids``."""
    store = Store(spark, store_path)
    history = BasketHistory(store, "baskets")
    edges = (
        history.of_baskets(literal_table(spark, zip(user_ids), "basket string"))
        if user_ids
        else history.edges()
    )
    if version is not None:
        if not 0 <= version <= store.facts["last_version"]:
            raise ValueError(
                f"version must be from 0 to {store.facts['last_version']}, got {version}"
            )
        edges = edges.filter(F.col("version") <= version)
    return edges.selectExpr("basket AS user_id", "item AS business_id")


def basket_store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_runs: int = 2
) -> DataFrame:
    """Ingest the input CSV files into a basket store over ``n_runs`` runs and return each version's additions."""
    require_at_least(1, n_runs=n_runs)
    stored_path = table_path(data_dir, "interactions")
    input_path = table_path(data_dir, "interaction_lines")
    root = resolve_output_folder(spark, output_dir)
    n_files = (
        read_lines(spark, input_path, costly_to_parse=False)
        .select("file_name")
        .distinct()
        .count()
    )
    runs = [
        run_basket_delivery(spark, stored_path, input_path, root, -(-n_files // n_runs))
        for _ in range(n_runs)
    ]
    return runs[-1].rows
