"""Build a Merkle tree incrementally, updating each node's witness (inclusion proof) as nodes are appended.

A *witness* has one step per level above its node: the hex digests of the siblings ``before`` and ``after`` the
path. An *open* subtree is complete but does not have all its siblings yet, and stores the partial witnesses of its
nodes. Each sibling that completes later extends them, so finished parts of the tree need not be retained.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

Step = dict[str, str]
Witness = list[Step]

ROWS_PER_BATCH = 4_096


class OpenSubtree(NamedTuple):
    """A subtree awaiting siblings. All ``witnesses`` end in the same ``step`` object, so updating it updates them."""

    digest: str
    step: Step
    witnesses: list[Witness]


class Frontier:
    """The open subtrees of a fixed-height Merkle tree with up to ``arity`` children per parent."""

    def __init__(self, arity: int, height: int):
        self._arity = arity
        self._open: list[list[OpenSubtree]] = [[] for _ in range(height)]
        self._root: str | None = None

    def append(self, digest: str) -> Witness:
        """Append a node and return its witness, which is complete once ``close`` has been called."""
        witness: Witness = []
        self._complete(0, digest, [witness])
        return witness

    def close(self) -> str | None:
        """Merge any remaining partial sibling groups into parent nodes and return the root digest."""
        for level, siblings in enumerate(self._open):
            if siblings:
                self._join(level)
        return self._root

    def _complete(self, level: int, digest: str, witnesses: list[Witness]) -> None:
        if level == len(self._open):
            self._root = digest
            return
        siblings = self._open[level]
        step = {"before": "".join(sibling.digest for sibling in siblings), "after": ""}
        for witness in witnesses:
            witness.append(step)
        for sibling in siblings:
            sibling.step["after"] += digest
        siblings.append(OpenSubtree(digest, step, witnesses))
        if len(siblings) == self._arity:
            self._join(level)

    def _join(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        parent_digest = sha256(
            "".join(sibling.digest for sibling in siblings).encode()
        ).hexdigest()
        self._complete(
            level + 1,
            parent_digest,
            [witness for sibling in siblings for witness in sibling.witnesses],
        )


def tree_height(n_nodes: int, arity: int) -> int:
    return next(height for height in range(64) if arity**height >= n_nodes)


def append_blocks(
    batches: Iterable[pa.RecordBatch], arity: int, block_height: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Add ``witness`` and ``top`` (the block's root digest) to nodes presorted by ``tree``, ``block`` and position.

    A block is an aligned subtree. All blocks of a tree have the same height, including a partial final block.
    ``total`` is the number of nodes in the tree.
    """

    def iter_rows_with_witnesses() -> Iterator[dict]:
        nodes = (node for batch in batches for node in batch.to_pylist())
        for (_, _, n_nodes), block in groupby(
            nodes, itemgetter("tree", "block", "total")
        ):
            frontier = Frontier(arity, min(block_height, tree_height(n_nodes, arity)))
            block_rows = [
                node | {"witness": frontier.append(node["digest"])} for node in block
            ]
            block_root = frontier.close()
            yield from (node | {"top": block_root} for node in block_rows)

    rows = iter_rows_with_witnesses()
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)
