"""Store a corpus as bit-packed token ids, with a block offset index for random access.

The ``.bin`` files contain only blocks of packed ids (see ``bit_packing``), using the minimum bit width
for the vocabulary. Blocks are byte-aligned and contain whole documents. The Parquet table ``blocks``
has one row per block:

- ``file`` and ``byte_offset``: the location of the block,
- ``start`` and ``n_tokens``: its token range within the corpus,
- ``doc_ids`` and ``doc_lengths``: its documents, in order,
- ``checksum``: the CRC-32 of its bytes.
"""

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbasket.llm import task_files
from starbasket.llm.batches import as_bytes, iter_text_chunks
from starbasket.llm.bit_packing import (
    GROUP_SIZE,
    required_bits,
    byte_range,
    pack,
    unpack,
)
from starbasket.llm.tokenizing import Encoder
from starbasket.operators.skew import lookup_join
from starbasket.sources.files import Location
from starbasket.sources.scratch import materialize
from starbasket.sources.store import Store

BLOCKS_PER_FILE = 256
BLOCKS_PER_READ_TASK = 32
WRITTEN_BLOCKS_SCHEMA = (
    "part long, start long, n_tokens long, file string, byte_offset long, "
    "doc_ids array<long>, doc_lengths array<long>, checksum long"
)


@dataclass(frozen=True)
class _Layout:
    folder: str
    bits: int
    end_id: int
    block_bytes: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_bytes: int = 2**21,
) -> "TokenFiles":
    """Tokenize each ``text`` without truncation, append ``end_id`` and write the tokens in ``doc_id`` order.

    Null text is treated as empty and produces only ``end_id``. Rows with duplicate ids are all written, in a
    deterministic order based on their text, and null ids sort last. Other columns are ignored. Each block covers
    about ``block_bytes`` of text. Existing files in the folder are replaced only after all new files are written.
    Empty input produces an empty block index.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = required_bits(max(Encoder(definition).largest_id(), end_id))
    # The last two sort keys spread a skewed id, and even exact duplicate rows, across range partitions.
    keyed = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    sorted_docs = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    store = Store(spark, folder)
    with store.publishing(bits=bits, end_id=end_id):
        store.withdraw_tables()
        layout = _Layout(
            Location(spark, store.new_folder("ids")).uri(), bits, end_id, block_bytes
        )
        write = partial(
            _write_partition,
            spark.sparkContext.broadcast({"definition": definition}),
            layout,
        )
        blocks = store.replace(
            "blocks",
            _with_global_offsets(
                materialize(sorted_docs.mapInArrow(write, WRITTEN_BLOCKS_SCHEMA))
            ),
        )
        store.facts["n_blocks"] = blocks.count()
    return TokenFiles(spark, folder)


def _write_partition(
    tokenizer: Broadcast, layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition of documents and yield an index row per block, with a partition-relative ``start``."""
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its token cache.
    if "encoder" not in tokenizer.value:
        # Each task has a single core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    partition_id = TaskContext.get().partitionId()
    start = 0
    chunks = iter_text_chunks(batches, layout.block_bytes)
    for file_index, first_chunk in enumerate(chunks):
        filename = task_files.make_attempt_filename(
            f"ids-{partition_id:07d}-{file_index:04d}", ".bin"
        )
        with task_files.create(layout.folder, filename) as file:
            for chunk in chain([first_chunk], islice(chunks, BLOCKS_PER_FILE - 1)):
                ids, doc_ends = encoder.encode(as_bytes(chunk["text"]))
                ids = np.insert(ids, doc_ends, layout.end_id)
                packed = pack(ids, layout.bits)
                block = {
                    "part": [partition_id],
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "file": [filename],
                    "byte_offset": [file.tell()],
                    "doc_ids": pa.array(
                        [chunk["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "doc_lengths": [np.diff(doc_ends, prepend=0) + 1],
                    "checksum": [zlib.crc32(packed)],
                }
                file.write(packed)
                start += len(ids)
                yield pa.record_batch(block)


def _with_global_offsets(blocks: DataFrame) -> DataFrame:
    """Convert partition-relative ``start`` offsets to global ones. Only the per-partition totals are sorted."""
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier"),
    )
    return (
        lookup_join(blocks, offsets, ["part"])
        .withColumn("start", F.expr("start + earlier"))
        .drop("part", "earlier")
    )


class TokenFiles:
    """Reader for the token files published in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        store = Store(spark, folder)
        self.bits: int = store.facts["bits"]
        self.blocks = store.read("blocks")
        self.ids_folder = Location(spark, store.folders("ids")[0]).uri()
        self._n_tasks = max(
            spark.sparkContext.defaultParallelism,
            store.facts["n_blocks"] // BLOCKS_PER_READ_TASK,
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document, including its end token."""

        def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int64)
            )

        return self._read("ids", "array<long>", to_id_lists)

    def checksums(self) -> DataFrame:
        """Like ``documents``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

        def to_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.array(
                [zlib.crc32(document) for document in np.split(ids, offsets[1:-1])],
                pa.int64(),
            )

        return self._read("ids_crc32", "long", to_checksums)

    def _read(
        self,
        name: str,
        data_type: str,
        convert: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> DataFrame:
        read = partial(_read_blocks, self.ids_folder, self.bits, name, convert)
        schema = f"doc_id long, start long, n_tokens long, {name} {data_type}"
        return self.blocks.repartition(self._n_tasks).mapInArrow(read, schema)

    def span(self, start: int, count: int) -> np.ndarray:
        """Return up to ``count`` token ids from offset ``start``, reading only the required byte ranges."""
        overlapping = self.blocks.filter(
            f"start < {start + count} AND start + n_tokens > {start}"
        )
        slices = [np.empty(0, "<u4")]
        for block in sorted(
            overlapping.select("start", "n_tokens", "file", "byte_offset").collect()
        ):
            local_start = max(0, start - block.start)
            n_to_read = min(block.n_tokens, start + count - block.start) - local_start
            offset, n_bytes = byte_range(local_start, n_to_read, self.bits)
            with task_files.open_random_access(self.ids_folder, block.file) as file:
                unpacked = unpack(
                    file.read_at(n_bytes, block.byte_offset + offset), self.bits
                )
            slices.append(unpacked[local_start % GROUP_SIZE :][:n_to_read])
        return np.concatenate(slices)


def _read_blocks(
    folder: str,
    bits: int,
    name: str,
    convert: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        with task_files.open_random_access(folder, block["file"]) as file:
            packed = file.read_at(
                byte_range(0, block["n_tokens"], bits)[1], block["byte_offset"]
            )
        if zlib.crc32(packed) != block["checksum"]:
            raise OSError(
                f"the block at byte {block['byte_offset']} of {block['file']} is damaged"
            )
        offsets = np.cumsum([0, *block["doc_lengths"]])
        documents = {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "start": block["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            name: convert(unpack(packed, bits)[: block["n_tokens"]], offsets),
        }
        yield pa.record_batch(documents)
