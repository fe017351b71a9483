"""Column expressions for itemsets stored as arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonicalize(items: Column | str) -> Column:
    """Return the distinct non-null items sorted by code point. A null array is treated as empty."""
    return F.sort_array(F.array_distinct(F.array_compact(F.coalesce(items, F.array()))))


def fingerprint(items: Column | str) -> Column:
    """Hash a canonical itemset of any length into a fixed-size join key."""
    return F.unhex(F.sha2(F.to_json(items), 256))


def set_digest(member: Column | str) -> Column:
    """Aggregate a group's members into an order-independent 128-bit digest. Expects distinct members; ignores nulls."""
    hashes = (
        F.bit_xor(F.when(F.isnotnull(member), F.xxhash64(F.lit(seed), member)))
        for seed in (0, 1)
    )
    return F.array(*hashes)


def itemset_output_columns(
    separator: str = ",", label: str = "itemset"
) -> list[Column]:
    """Return the output columns for ``items``: a delimited string and the itemset size."""
    return [
        F.array_join("items", separator).alias(label),
        F.size("items").alias("size"),
    ]


def sorted_pair_columns(
    first_alias: str = "item_a", second_alias: str = "item_b"
) -> list[Column]:
    """Return the ``anchor`` and ``item`` of a mined pair as two columns in code point order."""
    return [
        F.least("anchor", "item").alias(first_alias),
        F.greatest("anchor", "item").alias(second_alias),
    ]
