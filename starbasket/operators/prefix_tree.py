"""Match a batch of tails against a prefix tree of their anchors' itemsets, within a single task.

Itemsets with a common prefix share a path, so a tail matches that prefix only once. The tree is built and
traversed level by level, using flat arrays.

This module and ``growth`` are serialized with the tasks and shipped to the executors.
"""

from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starbasket.operators.growth import factorize_rows


class PrefixTree:
    """Prefix tree of itemsets given as rows of ``anchor`` and ``others``. ``ends`` holds each row's terminal node.

    Items are integer-encoded, and the first nodes are the items themselves, as anchors. An edge is encoded as
    ``parent * n_items + item``, and the remaining nodes are numbered in the sort order of their incoming edges.
    """

    def __init__(self, sets: pa.Table):
        item_lists = sets["others"].combine_chunks()
        anchors = sets["anchor"].combine_chunks()
        self._names = pa.concat_arrays([anchors, item_lists.flatten()]).unique()
        self._n_items = len(self._names)
        self.ends = self._codes(anchors)
        row_indices = pc.list_parent_indices(item_lists).to_numpy()
        item_codes = self._codes(item_lists.flatten())
        self._partners = np.unique(self.ends[row_indices] * self._n_items + item_codes)

        path_items = np.sort(row_indices * self._n_items + item_codes) % self._n_items
        lengths = np.bincount(row_indices, minlength=sets.num_rows)
        offsets = np.cumsum(lengths) - lengths
        active_rows = np.arange(sets.num_rows)
        levels, self.n_nodes = [], self._n_items
        for depth in range(lengths.max()):
            active_rows = active_rows[lengths[active_rows] > depth]
            edges, children = np.unique(
                self.ends[active_rows] * self._n_items
                + path_items[offsets[active_rows] + depth],
                return_inverse=True,
            )
            self.ends[active_rows] = self.n_nodes + children
            self.n_nodes += len(edges)
            levels.append(edges)
        self._edges = np.concatenate(levels)

    def _codes(self, names: pa.Array) -> np.ndarray:
        return pc.index_in(names, self._names).fill_null(-1).to_numpy().astype(np.int64)

    def count(
        self, tails: pa.Table, by_tail: Sequence[str], max_cells: int
    ) -> np.ndarray:
        """Return the total weight of the tails that match each node. A tail's ``items`` may span several rows."""
        counts = np.zeros(self.n_nodes, np.int64)
        item_lists = tails["items"].combine_chunks()
        anchor_codes = self._codes(tails["anchor"].combine_chunks())
        row_indices = pc.list_parent_indices(item_lists).to_numpy()
        item_codes = self._codes(item_lists.flatten())
        is_candidate = (item_codes >= 0) & _search_sorted(
            self._partners, anchor_codes[row_indices] * self._n_items + item_codes
        )[1]
        tail_ids, representative_rows = factorize_rows(tails, by_tail)
        tail_ids, item_codes = np.divmod(
            np.sort(
                tail_ids[row_indices[is_candidate]] * self._n_items
                + item_codes[is_candidate]
            ),
            self._n_items,
        )
        offsets = np.searchsorted(tail_ids, np.arange(len(representative_rows) + 1))
        weights = tails["weight"].to_numpy()[representative_rows]

        # A match is a node that a tail has reached, plus the start and end offsets of the tail's remaining items.
        pending = [
            np.stack([anchor_codes[representative_rows], offsets[:-1], offsets[1:]])
        ]
        while pending:
            nodes, starts, ends = matches = pending.pop()
            sizes = ends - starts
            if sizes.sum() > max_cells and len(nodes) > 1:
                pending += np.array_split(matches, 2, axis=1)
            elif sizes.any():
                positions = np.arange(sizes.sum()) + np.repeat(
                    ends - np.cumsum(sizes), sizes
                )
                edge_indices, exists = _search_sorted(
                    self._edges,
                    np.repeat(nodes, sizes) * self._n_items + item_codes[positions],
                )
                children = self._n_items + edge_indices[exists]
                positions = positions[exists]
                np.add.at(counts, children, weights[tail_ids[positions]])
                pending.append(
                    np.stack(
                        [children, positions + 1, offsets[tail_ids[positions] + 1]]
                    )
                )
        return counts


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def task_function(by_tail: Sequence[str], max_cells: int, kept: Sequence[str]):
    """Build a cogrouped ``applyInArrow`` function that adds ``support`` to the ``kept`` columns of an itemset batch."""

    def count_supports(sets: pa.Table, tails: pa.Table) -> pa.Table:
        supports = np.zeros(sets.num_rows, np.int64)
        if sets.num_rows and tails.num_rows:
            tree = PrefixTree(sets)
            supports = tree.count(tails, by_tail, max_cells)[tree.ends]
        return sets.select(kept).append_column("support", pa.array(supports))

    return count_supports
