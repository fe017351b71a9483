"""Count item pairs from a small, fixed vocabulary within a single task.

This module is pickled by value and shipped to the executors, so it imports nothing from the package.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIRS_PER_STEP = 2**21


def count_pairs(
    vocabulary: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matrix index ``cell`` (``first * size + second``) and count ``n`` of each pair in ``items``."""
    size = len(vocabulary)
    vocabulary_array = pa.array(vocabulary, pa.string())
    matrix = np.zeros(size * size, np.int64)
    for batch in batches:
        codes = (
            pc.index_in(batch["items"].flatten(), vocabulary_array)
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = pc.list_parent_indices(batch["items"]).to_numpy()[codes >= 0]
        codes = codes[codes >= 0].astype(np.int64)
        lengths = np.bincount(row_indices)
        offsets = np.cumsum(lengths) - lengths
        # Equal-length baskets form a 2D array, so two fixed arrays of column indices select all their pairs.
        for length in np.unique(lengths[lengths > 1]):
            baskets = np.sort(
                codes[offsets[lengths == length][:, None] + np.arange(length)]
            )
            first, second = np.triu_indices(length, 1)
            for chunk in np.array_split(
                baskets, 1 + len(baskets) * len(first) // PAIRS_PER_STEP
            ):
                np.add.at(
                    matrix, (chunk[:, first] * size + chunk[:, second]).ravel(), 1
                )
    cells = np.flatnonzero(matrix)
    yield from pa.table({"cell": cells, "n": matrix[cells]}).to_batches(
        max_chunksize=100_000
    )
