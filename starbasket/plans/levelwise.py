"""Resumable Apriori job that publishes one table per itemset size."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.operators.baskets import basket_edges, item_supports, prune_edges
from starbasket.operators.candidates import generate_next_candidates
from starbasket.operators.containment import count_match_support, match_ordered_itemsets
from starbasket.operators.pairs import frequent_pairs
from starbasket.plans.defaults import SUPPORT
from starbasket.plans.outputs import open_store
from starbasket.sources.scratch import materialize_with_metrics, observe_metrics
from starbasket.sources.store import Store
from starbasket.sources.tables import literal_table, read_table, get_table_versions


class LevelStats(NamedTuple):
    size: int
    n_candidates: int
    n_frequent: int
    total_support: int


LEVEL_SCHEMA = "size int, n_candidates bigint, n_frequent bigint, total_support bigint"


def levelwise_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    support: int = SUPPORT,
) -> DataFrame:
    """Mine frequent business itemsets level by level and return candidate statistics for each level.

    Each completed level is published as a table ``level_N`` of ``items`` (rarest first) and ``support``.
    A restart with the same input and support resumes after the last completed level.
    """
    require_at_least(1, support=support)
    store = open_store(spark, output_dir)
    job_metadata = {
        "source": get_table_versions(spark, data_dir, "interactions"),
        "support": support,
    }
    if not store.has_facts(**job_metadata):
        with store.publishing(**job_metadata, levels=[]):
            store.withdraw_tables()
            store.replace(
                "baskets", basket_edges(read_table(spark, data_dir, "interactions"))
            )

    levels = [LevelStats(*level) for level in store.facts["levels"]]
    # A candidate of size k requires k frequent subsets of size k - 1.
    while not levels or levels[-1].n_frequent > levels[-1].size:
        with store.publishing():
            levels.append(_mine_level(store, levels, support))
            store.facts["levels"] = levels
    return literal_table(
        spark, [level for level in levels if level.n_candidates], LEVEL_SCHEMA
    )


def _mine_level(
    store: Store, completed_levels: list[LevelStats], support: int
) -> LevelStats:
    size = len(completed_levels) + 1
    candidate_supports, n_candidates = _count_candidates(
        store, completed_levels, support
    )
    frequent, observation = observe_metrics(
        candidate_supports.filter(F.col("support") >= support).select(
            "items", "support"
        ),
        n_frequent=F.count("*"),
        total_support=F.zeroifnull(F.sum("support")),
    )
    frequent = store.replace(f"level_{size}", frequent)
    if size == 2:
        # Most items appear in no frequent pair, so prune them before counting later levels.
        paired_items = frequent.selectExpr("explode(items) AS item").distinct()
        store.replace("baskets", prune_edges(store.read("baskets"), paired_items))
    return LevelStats(size, n_candidates, **observation.get)


def _count_candidates(
    store: Store, completed_levels: list[LevelStats], support: int
) -> tuple[DataFrame, int]:
    """Return candidate supports, possibly omitting infrequent candidates, and the total candidate count."""
    edges = store.read("baskets")
    if not completed_levels:
        items, metrics = materialize_with_metrics(item_supports(edges), n=F.count("*"))
        return items.selectExpr("array(item) AS items", "support"), metrics["n"]
    last_level = completed_levels[-1]
    if last_level.size == 1:
        # Every pair of frequent items is a candidate, so compute the count without enumerating them.
        pairs = frequent_pairs(edges, support).selectExpr(
            "array(anchor, item) AS items", "support"
        )
        return pairs, math.comb(last_level.n_frequent, 2)
    candidates, metrics = materialize_with_metrics(
        generate_next_candidates(store.read(f"level_{last_level.size}")), n=F.count("*")
    )
    supports = count_match_support(
        match_ordered_itemsets(
            candidates.selectExpr("items AS set_key", "items"), edges
        )
    )
    return supports.withColumnRenamed("set_key", "items"), metrics["n"]
