"""Skew-resistant joins and counts for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import EXPANDED_BYTES, HOT_KEY_ROWS
from starbasket.sources.scratch import materialize_if_needed
from starbasket.sources.sizes import (
    estimate_source_bytes,
    fits_broadcast,
    sources_fit_broadcast,
)

# Caps the number of hot keys. Any key past this limit holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 20_000

# Hot keys are detected by sampling. This is the expected number of sampled rows for a key at the hot-key threshold.
HOT_KEY_SAMPLE_HITS = 100


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    The lookup is broadcast if it passes the size check. Otherwise each hot key is salted in proportion
    to its row count, and only the lookup rows for those keys are replicated. This does not rely on
    adaptive query execution (AQE), which by default misses skew among thousands of partitions.

    Hot keys are detected in ``df``. Pass ``skewed_like`` to use a DataFrame that is cheaper to read and has
    the same hot keys. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    # The planner cannot estimate an aggregate's output size reliably until it is materialized.
    lookup = materialize_if_needed(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, skewed_like)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, for a materialized lookup that is known to be too large to broadcast."""
    on = list(on)
    if skewed_like is None:
        skewed_like = df = materialize_if_needed(df)
    df, lookup, salt_cols = _add_salt_column(
        df, lookup, on, _estimate_hot_key_salts(skewed_like, on), "_salt"
    )
    return df.join(lookup, on + salt_cols, how).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides. ``right`` is the smaller side."""
    on, right = list(on), materialize_if_needed(right)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on)
    left = materialize_if_needed(left)
    left_salt_counts = _estimate_hot_key_salts(left, on)
    right_salt_counts = _estimate_hot_key_salts(right, on)
    left, right, left_salt_cols = _add_salt_column(
        left, right, on, left_salt_counts, "_left_salt"
    )
    right, left, right_salt_cols = _add_salt_column(
        right, left, on, right_salt_counts, "_right_salt"
    )
    return left.join(right, on + left_salt_cols + right_salt_cols).drop(
        *left_salt_cols, *right_salt_cols
    )


def _estimate_hot_key_salts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count. The estimate affects only partitioning, never the result."""
    if sources_fit_broadcast(df):
        return {}
    hot_key_rows = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / hot_key_rows)
    n_salts = F.least(
        F.ceil(F.count("*") / (fraction * hot_key_rows)), F.lit(MAX_SALTS)
    ).alias("n_salts")
    salt_counts = (
        df.select(F.xxhash64(*on).alias("key"))
        .sample(fraction, 0)
        .groupBy("key")
        .agg(n_salts)
    )
    return dict(
        salt_counts.filter("n_salts > 1")
        .orderBy(F.desc("n_salts"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _salt_count_sql(
    df: DataFrame, on: Sequence[str], salt_counts: dict[int, int]
) -> str:
    """Return SQL for the salt count of a row's join key. Key columns are cast to their ``df`` types before hashing."""
    dtypes = dict(df.dtypes)
    hash_sql = "xxhash64({})".format(
        ", ".join(f"CAST(`{column}` AS {dtypes[column]})" for column in on)
    )
    hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    entries = ", ".join(f"{key_hash}L, {n}" for key_hash, n in salt_counts.items())
    return f"if({hash_sql} IN ({hashes}), map({entries})[{hash_sql}], 1)"


def _add_salt_column(
    skewed: DataFrame,
    replicated: DataFrame,
    on: Sequence[str],
    salt_counts: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a salt column to both sides if ``skewed`` has hot keys. Return both sides and the extra join keys."""
    if not salt_counts:
        return skewed, replicated, []
    n_salts = _salt_count_sql(skewed, on, salt_counts)
    while salt_col in {
        column.lower() for column in skewed.columns + replicated.columns
    }:
        salt_col += "_"
    # Salt by source partition ID: it spreads even identical rows and is stable across task retries.
    return (
        skewed.selectExpr("*", f"spark_partition_id() % {n_salts} AS {salt_col}"),
        replicated.selectExpr(
            "*", f"explode(sequence(0, {n_salts} - 1)) AS {salt_col}"
        ),
        [salt_col],
    )


def split_off_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (``None`` if there are no hot keys)."""
    df = materialize_if_needed(df)
    salt_counts = _estimate_hot_key_salts(df, keys)
    if not salt_counts:
        return df, None
    is_hot = F.expr(_salt_count_sql(df, keys, salt_counts)) > 1
    return df.filter(~is_hot), df.filter(is_hot)


def with_group_size(
    df: DataFrame, keys: Sequence[str], output_col: str, at_least: int = 1
) -> DataFrame:
    """Add each row's group size, dropping rows with null keys and groups smaller than ``at_least``.

    Unlike a window function, this never shuffles a whole group into one task.
    """
    df = materialize_if_needed(df)
    group_sizes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias(output_col))
        .filter(f"{output_col} >= {at_least}")
    )
    return lookup_join(df, group_sizes, keys)


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data, which AQE would otherwise coalesce into a few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_for_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expanding rows, so that a larger input produces more tasks rather than larger ones."""
    spark = df.sparkSession
    n_bytes = estimate_source_bytes(df)
    if n_bytes is None:
        return repartition_across_tasks(df, *keys)
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            1 + n_bytes // EXPANDED_BYTES.of(spark),
        ),
        *keys,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], n_tiles: Column
) -> DataFrame:
    """Inner-join two DataFrames in which a key may have many rows on both sides.

    Each key's left rows are hashed into ``n_tiles`` tiles and its right rows are replicated to every tile,
    so that tiles can be joined in separate tasks. ``n_tiles`` must have the same value on every row of a key.
    """
    tiled = left.withColumn("_tile", F.pmod(F.xxhash64(*left.columns), n_tiles))
    replicated = right.withColumn("_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    return replicated.join(tiled.hint("merge"), [*on, "_tile"]).drop("_tile")
