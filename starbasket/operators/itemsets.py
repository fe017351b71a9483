"""Exact mining of frequent itemsets and sequences of any length, using parallel pattern growth.

Spark partitions the problem into one subproblem per frequent item (see ``projection``). A subproblem
within the cell limit is mined in a single task. Larger ones are split recursively in the same way,
so per-task memory use does not grow with the data.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starbasket.limits import MAX_TASK_CELLS, require_at_least, get_step_cells
from starbasket.operators import growth
from starbasket.operators.projection import Projection
from starbasket.operators.skew import lookup_join
from starbasket.operators.threshold import Threshold
from starbasket.sources.scratch import materialize, materialize_with_metrics

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(growth)


class BatchMiner(Protocol):
    """Mines a batch of subproblems, yielding their keys, the ``items`` that follow the anchor, and support counts."""

    def mine(self, tails: pa.Table) -> Iterator[pa.RecordBatch]: ...


# Builds a miner from the subproblem key columns. Used when only a subset of the frequent patterns is needed.
MinerFactory = Callable[[list[str]], BatchMiner]


def mine_frequent_itemsets(
    edges: DataFrame,
    threshold: int | Threshold,
    scope: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Return ``items`` (in code point order) and ``support`` for every itemset that meets the threshold.

    Duplicate edges are allowed. Each group defined by the non-null ``scope`` columns is mined independently,
    within the same Spark stages.
    """
    if max_size is not None:
        require_at_least(1, max_size=max_size)
    threshold = Threshold.of(threshold)
    edges = edges.select(*scope, *threshold.part_columns, "basket", "item")
    patterns = _mine_patterns(edges, threshold, list(scope), max_size or math.inf)
    return patterns.withColumn("items", F.sort_array("items"))


def search_itemsets(
    edges: DataFrame, support: int, max_size: int, miner_factory: MinerFactory
) -> DataFrame:
    """Return the frequent itemsets emitted by a custom miner, plus the short ones Spark counts during projection."""
    patterns = _mine_patterns(
        edges.select("basket", "item"), Threshold(support), [], max_size, miner_factory
    )
    return patterns.withColumn("items", F.sort_array("items"))


def mine_frequent_sequences(edges: DataFrame, support: int) -> DataFrame:
    """Return every frequent sequence of ``items``, matched at strictly increasing integer ``step`` values."""
    return _mine_patterns(
        edges.select("basket", "item", "step"), Threshold(support), [], math.inf
    )


def _mine_patterns(
    edges: DataFrame,
    threshold: Threshold,
    scope: list[str],
    max_size: float,
    miner_factory: MinerFactory | None = None,
) -> DataFrame:
    projection = Projection(edges, threshold, scope)
    singletons = projection.items.selectExpr(
        *scope, "array(item) AS items", *threshold.count_columns
    )
    if max_size == 1:
        return singletons
    subproblems = Subproblems(*projection.tails(), scope, projection.timed)
    return singletons.unionByName(
        subproblems.patterns(threshold, max_size, miner_factory)
    )


class Subproblems:
    """Splits tails into task-sized and oversized subproblems, each identified by ``keys`` (anchor column last).

    ``large_edges`` holds the oversized subproblems as edges scoped by ``keys``, or None if there are none.
    """

    def __init__(
        self, tails: DataFrame, n_cells: int, scope: list[str], timed: bool = False
    ):
        self.keys = [*scope, f"anchor_{len(scope)}"]
        self._n_cells, self._timed = n_cells, timed
        self._limit = MAX_TASK_CELLS.of(tails.sparkSession)
        self._step = get_step_cells(tails.sparkSession)
        self._small = tails.withColumnRenamed("anchor", self.keys[-1])
        self.large_edges = None
        if n_cells > self._limit:
            self._split_off_large()

    def _split_off_large(self) -> None:
        cell_counts = self._small.groupBy(*self.keys).agg(
            F.expr("sum(size(tail))").alias("n_cells")
        )
        large_keys, metrics = materialize_with_metrics(
            cell_counts.filter(f"n_cells > {self._limit}").select(*self.keys),
            n=F.count("*"),
        )
        if metrics["n"]:
            large_tails = materialize(lookup_join(self._small, large_keys, self.keys))
            edges = large_tails.selectExpr(
                "* EXCEPT (tail)", "inline(tail) AS (step, item)"
            )
            self.large_edges = edges if self._timed else edges.drop("step")
            self._small = lookup_join(self._small, large_keys, self.keys, "left_anti")

    def patterns(
        self,
        threshold: Threshold,
        max_size: float = math.inf,
        miner_factory: MinerFactory | None = None,
    ) -> DataFrame:
        """Return the scope columns, ``items`` (anchor first) and support counts of patterns with at least two items."""
        if miner_factory is None:
            miner = growth.PatternGrowthMiner(
                self.keys,
                threshold.support,
                threshold.per_part,
                max_size - 1,
                self._step,
            )
        else:
            miner = miner_factory(self.keys)
        suffixes = self.finished_by(
            miner, *(["supports array<bigint>"] if threshold.per_part else [])
        )
        if self.large_edges is not None:
            suffixes = suffixes.unionByName(
                _mine_patterns(
                    self.large_edges, threshold, self.keys, max_size - 1, miner_factory
                )
            )
        *scope, anchor = self.keys
        return suffixes.selectExpr(
            *scope, f"concat(array({anchor}), items) AS items", *threshold.count_columns
        )

    def finished_by(self, miner: BatchMiner, *extra_fields: str) -> DataFrame:
        """Hash-partition the small subproblems into batches of roughly the step size and mine one batch at a time."""
        spark = self._small.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = n_cores * max(1, math.ceil(self._n_cells / self._limit / n_cores))
        n_tasks = min(
            n_tasks, max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )
        n_batches = n_tasks * max(1, math.ceil(self._n_cells / self._step / n_tasks))
        result_fields = StructType.fromDDL(
            ", ".join(["items array<string>", "support bigint", *extra_fields])
        )
        schema = StructType(
            [*(self._small.schema[key] for key in self.keys), *result_fields]
        ).toNullable()
        return (
            self._small.selectExpr(
                "* EXCEPT (tail)",
                "tail.item AS items",
                *(["tail.place AS steps"] if self._timed else []),
                f"int(pmod(xxhash64({', '.join(self.keys)}), {n_batches})) AS batch",
                f"batch % {n_tasks} AS task",
            )
            .repartitionById(n_tasks, "task")
            .groupBy("task", "batch")
            .applyInArrow(growth.task_function(miner), schema)
        )
