"""Count item co-occurrences between two tiles within a single task.

This module is shipped to the executors with each task, so it must not import anything from the package.
"""

from itertools import groupby
from operator import itemgetter
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "low bigint, low_slot int, high bigint, high_slot int, supports array<bigint>"


def count_shared(
    batches: Iterable[pa.RecordBatch], tile_items: int, n_parts: int, at_least: int
) -> Iterator[pa.RecordBatch]:
    """Yield the slot pairs that share ``at_least`` or more baskets, with their per-part counts.

    Each input row is one block of a tile pair: the tile IDs ``low`` and ``high``, the block's ``part``, and the
    ``tile``, ``slot`` and ``bits`` arrays of its items. The rows of a tile pair must be contiguous. Only one count
    matrix is held in memory at a time.
    """
    columns = ["low", "high", "part", "tile", "slot", "bits"]
    blocks = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in columns)
        )
    )
    for (low, high), pair_blocks in groupby(blocks, itemgetter(0, 1)):
        counts = np.zeros((n_parts, tile_items, tile_items), np.int32)
        for _, _, part, tile, slot, bits in pair_blocks:
            high_tile_bits = np.zeros(tile_items, np.int64)
            high_tile_bits[slot[tile == high]] = bits[tile == high]
            counts[part, slot[tile == low]] += np.bitwise_count(
                (bits[tile == low, None] & high_tile_bits).view(np.uint64)
            )
        is_frequent = counts.sum(axis=0) >= at_least
        low_slots, high_slots = np.nonzero(
            np.triu(is_frequent, 1) if low == high else is_frequent
        )
        offsets = np.arange(len(low_slots) + 1, dtype=np.int32) * n_parts
        yield pa.record_batch(
            {
                "low": np.full(len(low_slots), low),
                "low_slot": low_slots.astype(np.int32),
                "high": np.full(len(low_slots), high),
                "high_slot": high_slots.astype(np.int32),
                "supports": pa.ListArray.from_arrays(
                    offsets, counts[:, low_slots, high_slots].T.ravel().astype(np.int64)
                ),
            }
        )
