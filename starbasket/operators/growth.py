"""Executor-side pattern growth: the final mining stage, which solves a batch of small subproblems in one task.

Each task receives the tails of many anchors, each anchor within the cell limit. They are mined together on flat
arrays, depth first and in *steps* of bounded size. A *cell* is one item in one tail. Cells are stored once, and
longer patterns hold only the indices of the cells that can extend them.

This module is serialized to the executors with its tasks, so it must not import from the rest of the package.
"""

from typing import Iterator, NamedTuple, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SuffixEntries(NamedTuple):
    """Parallel arrays with one entry per cell. ``place`` is the sort key within a tail."""

    place: np.ndarray
    item: np.ndarray
    part: np.ndarray
    weight: np.ndarray


class PatternMatches(NamedTuple):
    """Parallel arrays sorted by ``tail`` and position. The item at ``cell`` is a candidate extension of ``pattern``."""

    pattern: np.ndarray
    tail: np.ndarray
    cell: np.ndarray


class PatternGrowthMiner(NamedTuple):
    """Mines tails into rows containing the ``keys``, the ``items`` that follow the anchor, and support counts."""

    keys: Sequence[str]
    support: int
    per_part: Sequence[int]
    max_items: float
    max_cells: int

    def mine(self, tails: pa.Table) -> Iterator[pa.RecordBatch]:
        subproblems, item_names, cells, matches = self._encoded(tails)
        # A path is a subproblem ID followed by item IDs. Each frame holds one depth's paths and their pending steps.
        stack = [(np.arange(len(subproblems))[:, None], iter([matches]))]
        while stack:
            paths, steps = stack[-1]
            if (matches := next(steps, None)) is None:
                stack.pop()
                continue
            paths, counts, matches = self._extended(
                paths, cells, matches, len(item_names)
            )
            if not len(paths):
                continue
            result = subproblems.take(paths[:, 0])
            result = result.append_column(
                "items",
                _to_list_array(item_names.take(paths[:, 1:].ravel()), len(paths)),
            )
            result = result.append_column("support", pa.array(counts.sum(axis=1)))
            if self.per_part:
                result = result.append_column(
                    "supports", _to_list_array(pa.array(counts.ravel()), len(paths))
                )
            yield from result.to_batches(max_chunksize=50_000)
            if paths.shape[1] <= self.max_items:
                stack.append((paths, self._next_steps(cells, matches)))

    def _encoded(
        self, tails: pa.Table
    ) -> tuple[pa.Table, pa.Array, SuffixEntries, PatternMatches]:
        """Encode tails as flat arrays. Return the subproblem keys, item dictionary, cells and initial matches."""
        subproblem_ids, first_rows = factorize_rows(tails, self.keys)
        basket_keys = [*self.keys, "basket", *(["part"] if self.per_part else [])]
        item_lists = tails["items"].combine_chunks()
        row_ids = pc.list_parent_indices(item_lists).to_numpy()
        encoded_items = item_lists.flatten().dictionary_encode()
        item_ids = encoded_items.indices.to_numpy()
        # Itemsets can use any fixed item order; sequences must use time order.
        positions = item_ids
        if "steps" in tails.column_names:
            positions = np.unique(
                pc.list_flatten(tails["steps"]).to_numpy(), return_inverse=True
            )[1]
        part_ids = (
            tails["part"].to_numpy()[row_ids]
            if self.per_part
            else np.zeros(len(row_ids), np.int8)
        )
        cells = SuffixEntries(
            positions, item_ids, part_ids, tails["weight"].to_numpy()[row_ids]
        )
        tail_ids = factorize_rows(tails, basket_keys)[0][row_ids]
        cell_ids = np.argsort(tail_ids * len(positions) + positions)
        matches = PatternMatches(
            subproblem_ids[row_ids[cell_ids]], tail_ids[cell_ids], cell_ids
        )
        return (
            tails.select(self.keys).take(first_rows),
            encoded_items.dictionary,
            cells,
            matches,
        )

    def _extended(
        self,
        paths: np.ndarray,
        cells: SuffixEntries,
        matches: PatternMatches,
        n_items: int,
    ) -> tuple[np.ndarray, np.ndarray, PatternMatches]:
        """Return the frequent one-item extensions of ``paths``, their counts, and the matches of their last items."""
        pattern_ids, tail_ids, cell_ids = matches
        n_parts = len(self.per_part) or 1
        candidates, candidate_ids = np.unique(
            pattern_ids * n_items + cells.item[cell_ids], return_inverse=True
        )
        counts = np.bincount(
            candidate_ids * n_parts + cells.part[cell_ids],
            cells.weight[cell_ids],
            minlength=len(candidates) * n_parts,
        )
        counts = counts.astype(np.int64).reshape(-1, n_parts)
        is_frequent = (counts.sum(axis=1) >= self.support) & (
            counts >= (self.per_part or 0)
        ).any(axis=1)
        parent_ids, last_items = np.divmod(candidates[is_frequent], n_items)
        mask = is_frequent[candidate_ids]
        frequent_matches = PatternMatches(
            (np.cumsum(is_frequent) - 1)[candidate_ids[mask]],
            tail_ids[mask],
            cell_ids[mask],
        )
        return (
            np.column_stack([paths[parent_ids], last_items]),
            counts[is_frequent],
            frequent_matches,
        )

    def _next_steps(
        self, cells: SuffixEntries, matches: PatternMatches
    ) -> Iterator[PatternMatches]:
        """Build a new tail for each match from the later matches in its tail. Steps never split a pattern."""
        pattern_ids, tail_ids, cell_ids = matches
        sort_keys = tail_ids * len(cells.place) + cells.place[cell_ids]
        starts = np.searchsorted(sort_keys, sort_keys, side="right")
        lengths = np.searchsorted(tail_ids, tail_ids, side="right") - starts
        heads = np.flatnonzero(lengths)
        step_ids = (np.cumsum(np.bincount(pattern_ids, lengths)) // self.max_cells)[
            pattern_ids[heads]
        ]
        step_order = np.argsort(step_ids, kind="stable")

        def project_suffixes(heads: np.ndarray) -> PatternMatches:
            sizes = lengths[heads]
            head_indices = np.repeat(heads, sizes)
            suffix_indices = np.arange(len(head_indices)) + np.repeat(
                starts[heads] + sizes - np.cumsum(sizes), sizes
            )
            return PatternMatches(
                pattern_ids[head_indices], head_indices, cell_ids[suffix_indices]
            )

        return map(
            project_suffixes,
            np.split(
                heads[step_order], np.flatnonzero(np.diff(step_ids[step_order])) + 1
            ),
        )


def task_function(miner):
    """Wrap a batch miner as an ``applyInArrow`` function that streams its output."""

    def mine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Time ties can leave empty tails. The cell limit does not count them, so drop them to bound memory use.
        filtered = (
            batch.filter(pc.greater(pc.list_value_length(batch["items"]), 0))
            for batch in batches
        )
        if tails := list(filter(len, filtered)):
            yield from miner.mine(pa.Table.from_batches(tails))

    return mine_batches


def factorize_rows(
    table: pa.Table, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by ``columns``. Return a dense group ID for each row and the index of each group's first row."""
    group_ids = np.zeros(table.num_rows, np.int64)
    for column in columns:
        codes = table[column].combine_chunks().dictionary_encode()
        combined = group_ids * len(codes.dictionary) + codes.indices.to_numpy()
        _, first_rows, group_ids = np.unique(
            combined, return_index=True, return_inverse=True
        )
    return group_ids, first_rows


def _to_list_array(values: pa.Array, n_lists: int) -> pa.ListArray:
    offsets = np.arange(n_lists + 1, dtype=np.int32) * (len(values) // n_lists)
    return pa.ListArray.from_arrays(offsets, values)
