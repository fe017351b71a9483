"""Build Burrows-Wheeler transforms (BWTs) of sets of byte strings and merge them by interleave refinement.

A BWT has one *row* per suffix of its strings, in sorted order, storing the byte that precedes that suffix.
Merging BWTs means computing their *interleave*: the source shard of each merged row (Holt and McMillan,
2014). Rows from the same shard keep their relative order.

The interleave starts as a single block of concatenated shards. Each pass reads the next few bytes of the rows
that are still tied, using only the BWTs, then re-sorts any out-of-order blocks and splits them. The pass in which
two adjacent rows diverge determines their longest common prefix (LCP), and a row that differs from both
neighbours is skipped in later passes (Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Each pass compares 64-bit *words*: this many suffix bytes, plus a final byte holding the number of valid bytes.
WORD_BYTES = 7


class BwtShard(NamedTuple):
    """The BWT of one shard, with empty suffixes sorted first.

    ``heads`` holds the row of each full string, which has no preceding byte.
    """

    symbols: np.ndarray
    heads: np.ndarray


def transform(strings: Sequence[bytes]) -> BwtShard:
    """Build the BWT of one shard by sorting its suffixes. Ties are broken by input string order."""
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes) - 1
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    positions = np.arange(len(text))
    lengths = np.repeat(ends, sizes) - positions
    words, word_successor = _words(text, positions + (lengths > 0), lengths)
    suffix_array = _stable_argsort(words)
    _refine_suffix_order(
        suffix_array,
        *_build_step_table(suffix_array, words, word_successor),
        sizes.max()
    )
    ranks = np.empty_like(suffix_array)
    ranks[suffix_array] = positions
    return BwtShard(text[suffix_array - 1], ranks[ends - sizes + 1])


def _stable_argsort(words: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``words``.

    Sorting values is much faster than argsort, so the words are presorted with their indices packed into the low bits.
    """
    index_mask = np.uint64(2 ** len(words).bit_length() - 1)
    approx_order = (
        np.sort(words & ~index_mask | np.arange(len(words), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order.take(np.argsort(words.take(approx_order), kind="stable"))


class BwtMerge:
    """BWT shards merged on the first ``depth`` bytes of their suffixes.

    Rows and strings are numbered globally across shards. ``interleave`` lists the rows in merged order, and ``common``
    is the LCP array, capped at ``depth``. ``string``, ``offset`` and ``length`` identify each row's suffix.
    Suffixes shorter than ``shortest`` bytes are read but excluded from the merged order.
    """

    def __init__(self, shards: Sequence[BwtShard], depth: int, shortest: int = 0):
        self.depth = depth
        bases = np.cumsum([0, *(len(shard.symbols) for shard in shards)])
        first_bytes, successor = map(
            np.concatenate,
            zip(*map(_first_bytes_and_successors, shards, bases), strict=True),
        )
        self._locate(
            np.concatenate([shard.heads + base for shard, base in zip(shards, bases)]),
            successor,
        )
        words, word_successor = _words(first_bytes, successor, self.length)
        # Each shard's words are already sorted, so the stable sort only has to merge those runs.
        rows = np.argsort(words, kind="stable")
        self.interleave = rows.compress(self.length.take(rows) >= shortest)
        self.common = _refine_suffix_order(
            self.interleave, *_build_step_table(rows, words, word_successor), depth
        )

    def _locate(self, heads: np.ndarray, successor: np.ndarray) -> None:
        """Compute each row's string ID, offset and suffix length by traversing all strings from their head rows."""
        self.string, self.offset = np.empty((2, len(successor)), np.int32)
        rows = heads
        string_ids = np.arange(len(heads))
        offset = 0
        while len(rows):
            self.string[rows], self.offset[rows] = string_ids, offset
            next_rows = successor[rows]
            has_next = next_rows != rows
            rows = next_rows[has_next]
            string_ids = string_ids[has_next]
            offset = offset + 1
        self.length = (np.bincount(self.string) - 1)[self.string] - self.offset

    def repeated_rows(self, n_copies: np.ndarray) -> np.ndarray:
        """Return the rows whose first ``depth`` bytes occur at least twice, weighting each string by ``n_copies``.

        Rows that share such a prefix form an interval of the merged order in which every LCP reaches ``depth``.
        """
        reaches_depth = self.length[self.interleave] >= self.depth
        rows = self.interleave[reaches_depth]
        interval_ids = np.cumsum(self.common[reaches_depth] < self.depth)
        return rows[
            np.bincount(interval_ids, n_copies[self.string[rows]])[interval_ids] > 1
        ]


def _first_bytes_and_successors(
    shard: BwtShard, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first byte and the row of the suffix after it. An empty suffix is its own successor."""
    symbols = shard.symbols.astype(np.uint16) + 1
    symbols[shard.heads] = 0
    successor = np.argsort(symbols, kind="stable")
    first_bytes = shard.symbols[successor]
    successor[: len(shard.heads)] = np.arange(len(shard.heads))
    return first_bytes, successor + base


def _words(
    first_bytes: np.ndarray, successor: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's leading word and the index of the suffix that follows that word."""
    words = first_bytes
    jumps = [successor, successor.take(successor)]
    jumps.append(jumps[1].take(jumps[1]))
    for dtype, jump in zip((np.uint16, np.uint32, np.uint64), jumps, strict=True):
        words = words.astype(dtype) << 8 * words.itemsize | words.take(jump)
    words = words & ~np.uint64(255) | np.minimum(lengths, WORD_BYTES).astype(np.uint8)
    return words, jumps[2].take(jumps[1].take(successor))


def _build_step_table(
    order: np.ndarray, words: np.ndarray, successor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted words and a table that packs each suffix's word rank and successor for a single lookup.

    Equal words share a rank unless they terminate their suffixes, in which case they keep their existing order.
    """
    words = words.take(order)
    steps = np.empty_like(order)
    is_new_rank = np.append(True, words[1:] != words[:-1]) | (
        words.astype(np.uint8) < WORD_BYTES
    )
    steps[order] = np.maximum.accumulate(np.arange(len(order)) * is_new_rank) << 32
    return words, steps | successor


def _refine_suffix_order(
    order: np.ndarray, words: np.ndarray, steps: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``order`` in place and return its LCP array. The input must already be sorted by leading word."""
    active = np.arange(len(order))
    step = steps.take(order)
    n_splits = len(order)
    first_words = words.take(step >> 32)
    lcp = np.pad(_common_prefix_lengths(first_words[:-1], first_words[1:]), (1, 0))[
        : len(order)
    ]
    is_start = lcp < WORD_BYTES
    lcp += ~is_start * np.int32(depth)
    for offset in range(WORD_BYTES, depth, WORD_BYTES):
        if n_splits > len(active) // 8:
            pending = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
            active = active.take(pending)
            step = step.take(pending)
            is_start = is_start.take(pending)
            n_splits = 0
        if not len(active):
            break
        step = steps.take(step & 0xFFFFFFFF)
        ranks = (step >> 32).astype(np.int32)
        is_tied = ~is_start[1:]
        inversions = np.flatnonzero(is_tied & (ranks[1:] < ranks[:-1]))
        if len(inversions):
            dst, block_ends = _expand_to_blocks(inversions, is_start)
            src = dst.take(
                np.argsort(block_ends << 32 | ranks.take(dst), kind="stable")
            )
            ranks[dst], step[dst], order[active[dst]] = (
                ranks[src],
                step[src],
                order[active[src]],
            )
        splits = np.flatnonzero(is_tied & (ranks[1:] != ranks[:-1])) + 1
        lcp[active[splits]] = offset + _common_prefix_lengths(
            words.take(ranks[splits - 1]), words.take(ranks[splits])
        )
        is_start[splits] = True
        n_splits += len(splits)
    return np.minimum(lcp, depth)


def _expand_to_blocks(
    indices: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the blocks containing the sorted ``indices``, and the block end for each position."""
    bounds = np.flatnonzero(np.append(is_start, True))
    blocks = np.searchsorted(bounds, indices, side="right")
    blocks = blocks[np.append(True, blocks[1:] != blocks[:-1])]
    stops = bounds[blocks]
    sizes = stops - bounds[blocks - 1]
    return np.arange(sizes.sum()) + np.repeat(
        stops - np.cumsum(sizes), sizes
    ), np.repeat(stops, sizes)


def _common_prefix_lengths(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    diff_bits = (lower ^ upper).astype(">u8").view("<u8")
    n_equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
    return np.minimum(n_equal_bytes, lower.astype(np.uint8)).astype(np.int32)
