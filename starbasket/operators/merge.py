"""Upsert a batch of incoming records into a table with the same schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize_if_needed


def latest_per_key(records: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the latest record by ``arrival`` for each non-null key, selecting ``columns`` with the key first."""
    latest = F.max_by(
        F.struct(*(column for column in columns if column != key)), "arrival"
    ).alias("latest")
    return (
        records.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(latest)
        .select(key, "latest.*")
    )


def merge_unique(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Upsert into a table where rows sharing a key are exact duplicates. Each side is shuffled once, by key.

    Returns one row per key, with ``_action`` set to inserted, updated or unchanged.
    """
    row = F.struct(*stored.columns)
    existing = stored.groupBy(key).agg(F.any_value(row).alias("old"))
    action = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL OR new <=> old THEN 'unchanged'
             ELSE 'updated' END AS _action
    """
    joined = existing.join(delivered.select(key, row.alias("new")), key, "full")
    return joined.selectExpr("coalesce(new, old) AS row", action).select(
        "row.*", "_action"
    )


def merge_repeating(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Upsert into a table that may have several distinct rows per key; an incoming row replaces them all.

    ``_action`` is inserted, updated, or unchanged if every stored row for the key equals the incoming row.
    Stored rows whose key is not in ``delivered`` are deduplicated and marked as kept.
    """
    delivered = materialize_if_needed(delivered)
    row = F.struct(*stored.columns)
    compared = materialize_if_needed(
        lookup_join(stored, delivered.select(key, row.alias("new")), [key], "left")
        .select(
            *stored.columns,
            F.when(F.isnotnull("new"), row.eqNullSafe(F.col("new"))).alias("same")
        )
        .distinct()
    )
    unmatched = compared.filter("same IS NULL").selectExpr(
        *stored.columns, "'kept' AS _action"
    )
    unchanged_flags = compared.groupBy(key).agg(F.bool_and("same").alias("same"))
    action = "CASE WHEN same THEN 'unchanged' WHEN NOT same THEN 'updated' ELSE 'inserted' END"
    return unmatched.union(
        delivered.join(unchanged_flags, key, "left").selectExpr(*stored.columns, action)
    )
