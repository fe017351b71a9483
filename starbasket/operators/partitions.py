"""Partition profiling and load balancing."""

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.operators.ranking import with_running_total
from starbasket.sources.scratch import materialize_with_metrics, pin_partitions
from starbasket.sources.tables import literal_table

# A key is assigned individually if its weight exceeds this fraction of the mean partition load.
HEAVY_KEY_FRACTION = 0.1


def profile_partitions(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Pin the current partitioning, add ``partition_id``, and count the rows in each partition."""
    pinned = pin_partitions(df.withColumn("partition_id", F.spark_partition_id()))
    counts = dict(pinned.groupBy("partition_id").count().collect())
    return pinned, [
        counts.get(index, 0) for index in range(pinned.rdd.getNumPartitions())
    ]


def assign_balanced_partitions(
    weights: DataFrame, key: str, weight: str, n_partitions: int
) -> DataFrame:
    """Assign a ``partition_id`` to each key, balancing the load without splitting keys.

    Heavy keys (fewer than ten per partition) are assigned greedily, heaviest first, to the least loaded
    partition. Light keys fill the remaining capacity in key order, so a partition overflows by at most
    one light key. The assignment is deterministic.
    """
    require_at_least(1, n_partitions=n_partitions)
    weights, metrics = materialize_with_metrics(
        weights.select(key, weight), total=F.sum(weight)
    )
    total_weight = metrics["total"] or 0
    is_heavy = F.col(weight) > HEAVY_KEY_FRACTION * total_weight / n_partitions

    load_heap = [(0, partition) for partition in range(n_partitions)]
    heavy_assignments = []
    for row in weights.filter(is_heavy).orderBy(F.desc(weight), key).collect():
        load, partition = load_heap[0]
        heapq.heapreplace(load_heap, (load + row[weight], partition))
        heavy_assignments.append((*row, partition))
    loads = [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]

    target_load = _compute_target_load(loads, total_weight)
    end_offsets = F.lit(list(accumulate(max(0, target_load - load) for load in loads)))
    start_offset = F.col("running") - F.col(weight)
    light_assignments = with_running_total(
        weights.filter(~is_heavy), [], [key], weight
    ).select(
        key,
        weight,
        F.size(F.filter(end_offsets, lambda end: end <= start_offset)).alias(
            "partition_id"
        ),
    )
    schema = f"{weights.schema.toDDL()}, partition_id int"
    return light_assignments.union(
        literal_table(weights.sparkSession, heavy_assignments, schema)
    )


def _compute_target_load(loads: list[int], total_weight: int) -> int:
    """Return the target load per partition, excluding partitions that already exceed it."""
    remaining_loads = sorted(loads)
    while remaining_loads[-1] * len(remaining_loads) > total_weight:
        total_weight -= remaining_loads.pop()
    return (total_weight + len(remaining_loads) - 1) // len(remaining_loads)
