"""A read-only map from strings to rows, stored as a sorted array of 64-bit xxHash keys in memory-mapped files.

Spark range-partitions and sorts the entries by key, and each task writes one Arrow file. Each executor fetches
the files once and its Python workers share the mapped pages. This keeps the map off-heap and lets lookups run
without a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.llm import task_files


class Shard(NamedTuple):
    first_key: int
    file: str
    n_bytes: int


def write_digest_array(entries: DataFrame, folder: str, n_shards: int) -> list[Shard]:
    """Write rows keyed by ``name``, which must be unique and non-null, and return the shards in key order."""
    partitioned = entries.withColumn("key", F.xxhash64("name")).repartitionByRange(
        n_shards, "key"
    )
    shard_metadata = partitioned.sortWithinPartitions("key").mapInArrow(
        partial(write_shard, folder), "first_key long, file string, n_bytes long"
    )
    return sorted(Shard(*row) for row in shard_metadata.collect())


def write_shard(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write rows already sorted by ``key`` as a single batch, so the keys can be memory-mapped as one array."""
    if not (batches := list(batches)):
        return
    batch = pa.concat_batches(batches)
    filename = task_files.make_attempt_filename("digests", ".arrow")
    with task_files.create(folder, filename) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    yield pa.RecordBatch.from_pylist(
        [Shard(batch["key"][0].as_py(), filename, batch.nbytes)._asdict()]
    )


class DigestArray:
    """Memory-mapped reader for the local shard files of a digest array. Requires at least one shard."""

    def __init__(self, paths: Sequence[str]):
        self._shards = [
            pa.ipc.open_file(pa.memory_map(path)).get_batch(0) for path in paths
        ]
        self._keys = [
            shard["key"].to_numpy(zero_copy_only=True) for shard in self._shards
        ]
        self._first_keys = np.array([keys[0] for keys in self._keys])

    def find_in_lists(self, names: pa.ListArray, keys: pa.ListArray) -> pa.ListArray:
        """Look up each list of names by its keys and return the matching rows in list order, skipping misses."""
        matches = self.find(names.flatten(), keys.flatten().to_numpy()).sort_by("probe")
        input_offsets = names.offsets.to_numpy()
        offsets = np.searchsorted(
            matches["probe"].to_numpy(), input_offsets - input_offsets[0]
        ).astype(np.int32)
        rows = matches.drop_columns(["key", "probe"])
        values = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in rows.columns], rows.column_names
        )
        return pa.ListArray.from_arrays(offsets, values)

    def find(self, names: pa.Array, probe_keys: np.ndarray) -> pa.Table:
        """Return the stored rows matching ``names``, with each name's input index in the ``probe`` column.

        ``probe_keys`` must be the names' hashes as computed by Spark's ``xxhash64``.
        """
        order = np.argsort(probe_keys)
        indices_by_shard = np.split(
            order, np.searchsorted(probe_keys[order], self._first_keys[1:])
        )
        matches = []
        for shard, keys, indices in zip(
            self._shards, self._keys, indices_by_shard, strict=True
        ):
            starts = np.searchsorted(keys, probe_keys[indices], "left")
            n_equal = np.searchsorted(keys, probe_keys[indices], "right") - starts
            # Hashes can collide, so compare the full name of every entry with a matching key.
            entries = shard.take(
                np.repeat(starts - np.cumsum(n_equal) + n_equal, n_equal)
                + np.arange(n_equal.sum())
            )
            indices = pa.array(np.repeat(indices, n_equal))
            matches.append(
                entries.append_column("probe", indices).filter(
                    pc.equal(entries["name"], names.take(indices))
                )
            )
        return pa.Table.from_batches(matches)
