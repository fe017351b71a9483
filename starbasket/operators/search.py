"""Itemset searches that solve a batch of subproblems in one task without enumerating every frequent itemset.

As in ``growth``, each task receives the basket suffixes of many anchors. Both searches store a subproblem in vertical
format: one *column* per frequent item, listing the IDs of the suffixes that contain it. Extending an itemset with a
column intersects the other columns with it.

This module and ``growth`` are pickled by value and shipped to the executors with each task.
"""

from bisect import insort
from collections import defaultdict
from itertools import groupby
from typing import Iterator, NamedTuple, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starbasket.operators.growth import factorize_rows

Itemset = tuple[str, ...]
SuffixIds = tuple[int, ...]
ROWS_PER_BATCH = 10_000


class SubproblemBatch:
    """Splits a table of suffixes into subproblems, dropping items that are infrequent for their anchor."""

    def __init__(self, suffixes: pa.Table, keys: Sequence[str], support: int):
        self._table = suffixes
        self._keys = keys
        self._support = support
        self._tail, representative_rows = factorize_rows(suffixes, [*keys, "basket"])
        self._weights = suffixes["weight"].to_numpy()[representative_rows].tolist()
        self._is_unweighted = set(self._weights) == {1}

    def weight(self, suffix_ids: Sequence[int]) -> int:
        return (
            len(suffix_ids)
            if self._is_unweighted
            else sum(map(self._weights.__getitem__, suffix_ids))
        )

    def subproblems(self) -> Iterator[tuple[dict, dict[str, SuffixIds]]]:
        """Yield the key values and columns of each subproblem."""
        subproblem_ids, representative_rows = factorize_rows(self._table, self._keys)
        keys = self._table.select(self._keys).take(representative_rows).to_pylist()
        item_lists = self._table["items"].combine_chunks()
        row_ids = pc.list_parent_indices(item_lists).to_numpy()
        encoded = item_lists.flatten().dictionary_encode()
        items = encoded.dictionary.to_pylist()
        codes, column_ids = np.unique(
            subproblem_ids[row_ids] * len(items) + encoded.indices.to_numpy(),
            return_inverse=True,
        )
        frequent = np.flatnonzero(
            np.bincount(column_ids, self._table["weight"].to_numpy()[row_ids])
            >= self._support
        )
        suffix_ids = np.sort(
            column_ids * len(self._weights) + self._tail[row_ids]
        ) % len(self._weights)
        offsets = np.pad(np.cumsum(np.bincount(column_ids)), (1, 0))
        spans = zip(
            codes[frequent].tolist(),
            offsets[frequent].tolist(),
            offsets[frequent + 1].tolist(),
        )
        for index, group in groupby(spans, lambda span: span[0] // len(items)):
            yield keys[index], {
                items[code % len(items)]: tuple(suffix_ids[start:end].tolist())
                for code, start, end in group
            }

    def rows(self, records: list[dict], **extra_fields: pa.DataType) -> pa.RecordBatch:
        key_fields = {key: self._table[key].type for key in self._keys}
        schema = pa.schema(
            key_fields
            | {"items": pa.list_(pa.string()), "support": pa.int64()}
            | extra_fields
        )
        return pa.RecordBatch.from_pylist(records, schema)


class SearchNode:
    """Ordered columns with an inverted index by suffix ID, so that intersections visit only matching entries."""

    def __init__(self, columns: Sequence[SuffixIds]):
        self._columns = columns
        self._by_tail = defaultdict(list)
        for column_index, suffix_ids in enumerate(columns):
            for suffix_id in suffix_ids:
                self._by_tail[suffix_id].append(column_index)

    def narrowed_to(self, branch_index: int) -> dict[int, list[int]]:
        intersections = defaultdict(list)
        for suffix_id in self._columns[branch_index]:
            for column_index in self._by_tail[suffix_id]:
                intersections[column_index].append(suffix_id)
        return intersections


class ClosureSearch(NamedTuple):
    """Mines the closed itemsets of each anchor's suffixes by prefix-preserving closure extension (Uno et al., 2004).

    Each step adds an item and takes the closure, moving directly from one closed itemset to the next. A closure that
    includes an item from an earlier branch is skipped, because that branch has already emitted it.
    ``is_maximal`` is true if no other item in the suffixes extends the itemset to a frequent one.
    """

    keys: Sequence[str]
    support: int

    def mine(self, suffixes: pa.Table) -> Iterator[pa.RecordBatch]:
        batch = SubproblemBatch(suffixes, self.keys, self.support)
        records = []
        for keys, columns in batch.subproblems():
            item_groups = defaultdict(list)
            for item, suffix_ids in columns.items():
                item_groups[suffix_ids].append(item)
            stack = [self._extensions(batch, [], item_groups, set())]
            while stack:
                if (extension := next(stack[-1], None)) is None:
                    stack.pop()
                    continue
                items, support, item_groups, visited = extension
                records.append(
                    keys
                    | {
                        "items": items,
                        "support": support,
                        "is_maximal": not item_groups,
                    }
                )
                stack.append(self._extensions(batch, items, item_groups, visited))
                if len(records) == ROWS_PER_BATCH:
                    yield batch.rows(records, is_maximal=pa.bool_())
                    records = []
        yield batch.rows(records, is_maximal=pa.bool_())

    def _extensions(
        self,
        batch: SubproblemBatch,
        prefix: list[str],
        item_groups: dict[SuffixIds, list[str]],
        visited: set[SuffixIds],
    ) -> Iterator:
        """Yield the closed extensions of ``prefix``.

        ``item_groups`` groups items with identical suffix IDs. ``visited`` holds the columns of earlier branches.
        """
        columns = sorted(
            item_groups,
            key=lambda suffix_ids: (suffix_ids not in visited, len(suffix_ids)),
        )
        node = SearchNode(columns)
        for branch_index in range(len(visited), len(columns)):
            child_groups = defaultdict(list)
            child_visited = set()
            for column_index, suffix_ids in node.narrowed_to(branch_index).items():
                if batch.weight(suffix_ids) >= self.support:
                    child_groups[tuple(suffix_ids)] += item_groups[
                        columns[column_index]
                    ]
                    if column_index < branch_index:
                        child_visited.add(tuple(suffix_ids))
            if columns[branch_index] not in child_visited:
                yield prefix + child_groups.pop(columns[branch_index]), batch.weight(
                    columns[branch_index]
                ), child_groups, child_visited


class TopItemsets:
    """The current top ``n`` itemsets of one size, ordered by descending support and then by items."""

    def __init__(self, n: int):
        self._n = n
        self.entries: list[tuple[int, Itemset, dict]] = []

    def admit(self, support: int, items: Itemset) -> bool:
        return len(self.entries) < self._n or (-support, items) < self.entries[-1][:2]

    def add(self, support: int, items: Itemset, keys: dict) -> None:
        insort(self.entries, (-support, items, keys), key=lambda entry: entry[:2])
        del self.entries[self._n :]


class BranchAndBoundSearch(NamedTuple):
    """Finds the batch's top ``n`` itemsets of each size by branch and bound.

    Every key is an anchor, and therefore part of the itemset. Columns are visited by descending support, with ties
    broken by item ID. A branch's next few columns give an upper bound for all its itemsets, so the branch is pruned
    unless that bound would enter the top ``n``.
    """

    keys: Sequence[str]
    support: int
    sizes: Sequence[int]
    n: int

    def mine(self, suffixes: pa.Table) -> Iterator[pa.RecordBatch]:
        batch = SubproblemBatch(suffixes, self.keys, self.support)
        top_by_size = {size: TopItemsets(self.n) for size in self.sizes}
        for keys, columns in batch.subproblems():
            self._branch(batch, top_by_size, keys, tuple(keys.values()), columns)
        yield batch.rows(
            [
                keys
                | {
                    "items": [item for item in items if item not in keys.values()],
                    "support": -neg_support,
                }
                for top_itemsets in top_by_size.values()
                for neg_support, items, keys in top_itemsets.entries
            ]
        )

    def _branch(
        self,
        batch: SubproblemBatch,
        top_by_size: dict[int, TopItemsets],
        keys: dict,
        prefix: Itemset,
        columns: dict,
    ) -> None:
        ranked = sorted(
            (-batch.weight(suffix_ids), item) for item, suffix_ids in columns.items()
        )
        supports = [
            -neg_support for neg_support, _ in ranked if -neg_support >= self.support
        ]
        items, node = [item for _, item in ranked[: len(supports)]], None

        def can_enter_top_n(start: int, size: int) -> bool:
            stop = start + size - len(prefix)
            if stop > len(items):
                return False
            # The next columns are only guaranteed to have the smallest IDs when their supports are equal.
            min_ids = (
                tuple(sorted([*prefix, *items[start:stop]]))
                if supports[stop - 1] == supports[start]
                else ()
            )
            return top_by_size[size].admit(supports[stop - 1], min_ids)

        for branch_index, item in enumerate(items):
            itemset = tuple(sorted([*prefix, item]))
            if len(itemset) in top_by_size and can_enter_top_n(
                branch_index, len(itemset)
            ):
                top_by_size[len(itemset)].add(supports[branch_index], itemset, keys)
            if any(
                can_enter_top_n(branch_index, size)
                for size in top_by_size
                if size > len(itemset)
            ):
                node = node or SearchNode([columns[item_id] for item_id in items])
                child_columns = {
                    items[i]: suffix_ids
                    for i, suffix_ids in node.narrowed_to(branch_index).items()
                    if i > branch_index
                }
                self._branch(batch, top_by_size, keys, itemset, child_columns)
