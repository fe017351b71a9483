"""Bucketed state tables that accumulate across runs, so that a small run accesses only a few buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.operators.baskets import item_supports
from starbasket.operators.bitmaps import prefilter_for_join
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize, materialize_if_needed
from starbasket.sources.store import Store


def lookup_stored_rows(store: Store, name: str, lookup_keys: DataFrame) -> DataFrame:
    """Return the rows of a bucketed table that match ``lookup_keys`` on all its columns, using null-safe equality.

    Only the buckets for the requested keys are read, and their rows are filtered before any shuffle. If there are
    too many keys to broadcast, a Bloom filter is broadcast instead, so few non-matching rows are shuffled.
    """
    lookup_keys, key_struct = materialize_if_needed(lookup_keys.distinct()), F.struct(
        *lookup_keys.columns
    ).alias("_key")
    keys = lookup_keys.select(key_struct)

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        prefiltered = prefilter_for_join(rows.select(key_struct, "*"), keys, ["_key"])
        return lookup_join(prefiltered, keys, ["_key"], "left_semi").drop("_key")

    return store.read_buckets(name, lookup_keys, filter_by_keys)


def filter_new_rows(
    store: Store, name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not yet in the bucketed table. Input keys must be unique and non-null."""
    if name not in store:
        return rows
    rows = materialize(rows)
    existing = lookup_stored_rows(store, name, rows.select(*keys))
    return rows.join(existing, list(keys), "left_anti").select(*rows.columns)


def append_new_keys(
    store: Store, name: str, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append and return the rows whose key is not yet in the table. Rows sharing a key must be exact duplicates.

    Spark's streaming deduplication would shuffle every duplicate of a key to one task. Here each task
    deduplicates locally first.
    """
    return store.append(
        name, filter_new_rows(store, name, batch.distinct(), keys), bucket_by=keys
    )


def upsert_totals(store: Store, name: str, totals: DataFrame, *keys: str) -> DataFrame:
    """Add ``totals`` (one row per key, null keys allowed) to the stored totals and return the upserted rows."""
    if name in store:
        totals = materialize(totals)
        sums = [
            F.sum(column).alias(column)
            for column in totals.columns
            if column not in keys
        ]
        totals = (
            totals.unionByName(lookup_stored_rows(store, name, totals.select(*keys)))
            .groupBy(*keys)
            .agg(*sums)
        )
    return store.upsert(name, totals, keys, bucket_by=keys)


class BasketHistory:
    """All edges ingested into a store so far, bucketed by basket. Edges may have additional columns."""

    def __init__(self, store: Store, name: str):
        self._store, self._name = store, name

    def n_edges(self) -> int:
        return self._store.n_rows(self._name) if self._name in self._store else 0

    def edges(self) -> DataFrame:
        return self._store.read(self._name)

    def of_baskets(self, rows: DataFrame) -> DataFrame:
        """Return the stored edges for each ``basket`` in ``rows``."""
        return lookup_stored_rows(self._store, self._name, rows.select("basket"))

    def unseen(self, edges: DataFrame) -> DataFrame:
        """Materialize and return the edges that are not yet in the history. ``edges`` must be deduplicated."""
        return materialize(
            filter_new_rows(self._store, self._name, edges, ["basket", "item"])
        )

    def add(self, new_edges: DataFrame) -> None:
        self._store.append(self._name, new_edges, bucket_by=["basket"])


class MiningHistory(BasketHistory):
    """A history that also stores item supports and a copy of the edges bucketed by item, for itemset counting."""

    def of_items(self, rows: DataFrame) -> DataFrame:
        """Return the stored edges for each ``item`` in ``rows``."""
        return lookup_stored_rows(
            self._store, f"{self._name}_by_item", rows.select("item")
        )

    def supports(self, rows: DataFrame) -> DataFrame:
        """Return ``item`` and ``support`` for each item in ``rows`` that occurs in the history."""
        return lookup_stored_rows(
            self._store, f"{self._name}_supports", rows.select("item")
        )

    def add(self, new_edges: DataFrame) -> None:
        super().add(new_edges)
        self._store.append(f"{self._name}_by_item", new_edges, bucket_by=["item"])
        upsert_totals(
            self._store, f"{self._name}_supports", item_supports(new_edges), "item"
        )
