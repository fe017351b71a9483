"""Bitmaps stored as tables, and a Bloom filter semi-join built on them. Everything runs in the JVM.

A bitmap is split into *shards*. Each shard is one row with an array of 64-bit words, so a bitmap of any size can be
built with a regular aggregation and probed with a regular join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import FILTER_BYTES
from starbasket.sources.scratch import materialize
from starbasket.sources.sizes import fits_broadcast

WORD_BITS = 64
BLOOM_SHARD_WORDS = 4_096
# With six bits set per key, this size gives a false positive rate of about 1 in 250.
BLOOM_BITS_PER_KEY = 16
BLOOM_MAX_PROBES = 6


def bit_position_sql(position: str) -> tuple[str, str]:
    """Return SQL expressions for a bit position's word index and its bitmask within that word."""
    return (
        f"({position}) DIV {WORD_BITS}",
        f"shiftleft(1L, int(({position}) % {WORD_BITS}))",
    )


def build_bitmap_shards(
    rows: DataFrame, shard_index: str, word_index: str, mask: str
) -> DataFrame:
    """Combine the bitmasks of all rows with bitwise OR into ``shard`` and ``words``, omitting trailing zero words.

    ``shard_index``, ``word_index`` and ``mask`` are SQL expressions.
    """
    gap_sql = "entry.word - if(at = 0, 0, get(entries, at - 1).word + 1)"
    words_sql = f"flatten(transform(entries, (entry, at) -> array_append(array_repeat(0L, int({gap_sql})), entry.bits)))"
    return (
        rows.groupBy(
            F.expr(shard_index).alias("shard"), F.expr(word_index).alias("word")
        )
        .agg(F.expr(f"bit_or({mask})").alias("bits"))
        .groupBy("shard")
        .agg(F.expr("sort_array(collect_list(struct(word, bits)))").alias("entries"))
        .selectExpr("shard", f"{words_sql} AS words")
    )


def has_bits(words: str, word_index: str, mask: str) -> Column:
    return F.expr(f"(({mask}) & ~ifnull(get({words}, int({word_index})), 0L)) = 0")


def bloom_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows that match ``keys``, plus a few false positives, without shuffling ``rows``.

    Only a Bloom filter of at most ``FILTER_BYTES`` is broadcast. Exceeding its capacity raises the false positive rate
    but never drops a matching row. All bits of a key are in one word (Putze et al., 2007), so each row needs a single
    lookup. The join key columns must have the same types on both sides.
    """
    n_keys = max(1, keys.count())
    n_words = min(
        math.ceil(n_keys * BLOOM_BITS_PER_KEY / WORD_BITS),
        max(1, FILTER_BYTES.of(rows.sparkSession) // 8),
    )
    n_probes = min(BLOOM_MAX_PROBES, math.ceil(n_words * WORD_BITS / n_keys / 2))
    key_sql = ", ".join(f"`{column}`" for column in on)
    global_word_index = f"pmod(xxhash64({key_sql}), {n_words})"
    shard_index = f"{global_word_index} DIV {BLOOM_SHARD_WORDS}"
    word_index = f"{global_word_index} % {BLOOM_SHARD_WORDS}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(1, {key_sql}), {6 * probe}) & 63))"
        for probe in range(n_probes)
    )

    shards = materialize(build_bitmap_shards(keys, shard_index, word_index, mask)).toDF(
        "_shard", "_words"
    )
    return rows.join(
        F.broadcast(shards),
        F.expr(f"{shard_index} = _shard") & has_bits("_words", word_index, mask),
        "left_semi",
    )


def prefilter_for_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most unmatched rows to reduce an inner join's shuffle when ``lookup`` is too large to broadcast."""
    return rows if fits_broadcast(lookup) else bloom_semi_join(rows, lookup, on)
