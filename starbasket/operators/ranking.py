"""Ranks and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    require_at_least(0, n=n)
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_keys: SortOrder, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so each task
    shuffles at most ``n`` rows even for a skewed group.
    """
    require_at_least(0, n=n)
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def with_running_total(
    df: DataFrame, group_keys: Sequence[str], order_by: SortOrder, weight: str = "1"
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each group, and the group's ``total``.

    With the default weight, ``running`` is the rank. Rows are range-partitioned by the sort order, so a
    skewed group spans many partitions. Each partition is summed independently, then offset by the totals
    of the preceding ones. ``order_by`` must have no ties within a group, and the keys must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_keys, "_range"]
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.expr(f"sum({weight})").alias("_weight"))
        .select(
            *range_keys,
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn(
            "running", F.col("_before") + F.expr(f"sum({weight})").over(running_window)
        )
        .drop("_range", "_before")
    )
