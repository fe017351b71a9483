"""Vectorized numpy implementations of the per-shingle and per-band steps of ``line_minhash``, run on executors.

Spark interprets array lambdas element by element, so each shingle costs several times more in SQL. Both versions
use the same algorithm and parameters, but different hash functions, so their buckets are not interchangeable.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.llm.batches import ROW_BYTES, as_lists, as_strings, chunk_rows
from starbasket.llm.characters import HASH_MULTIPLIER, PIECE_CHARS, mix64
from starbasket.llm.line_minhash import BITMAP_WORDS, LineSimilarity
from starbasket.llm.rows import with_struct_fields

# Small enough for a chunk's hashes to fit in the CPU cache.
CHUNK_BYTES = 2**17
ROW_BITS = (CHUNK_BYTES // ROW_BYTES).bit_length()
HASH_BITS = 64 - ROW_BITS


def _shingle_keys(
    texts: list[str], line_prefixes: np.ndarray, width: int, piece_chars: int
) -> Iterator[np.ndarray]:
    """Yield all shingle keys, including duplicates, one piece at a time. Pieces overlap so no shingle is split."""
    joined = "".join(texts)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64))
    for start in range(0, len(joined) - width + 1, piece_chars):
        piece = joined[start : start + piece_chars + width - 1]
        code_points = np.frombuffer(piece.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = np.zeros(len(code_points) - width + 1, np.uint64)
        for offset in range(width):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        counts = np.diff((ends - start).clip(0, len(hashes)), prepend=0)
        keys = np.repeat(line_prefixes, counts) | mix64(hashes) >> ROW_BITS
        if start == 0:
            first_key = keys[0]
        # Overwrite windows that cross a line boundary with the first key, so deduplication removes them.
        boundary_indices = ends[:, None] - start - np.arange(1, width)
        keys[
            boundary_indices[(boundary_indices >= 0) & (boundary_indices < len(keys))]
        ] = first_key
        yield keys


def _distinct_keys(pieces: Iterator[np.ndarray]) -> np.ndarray:
    """Return the sorted, distinct keys of all pieces, buffering pieces until they reach the merged result's size."""

    def merge_unique(parts: list[np.ndarray]) -> np.ndarray:
        keys = np.concatenate(parts)
        keys.sort()
        return keys[np.append(True, keys[1:] != keys[:-1])]

    unique_keys, buffer = np.empty(0, np.uint64), []
    for piece in pieces:
        buffer.append(piece)
        if sum(map(len, buffer)) >= len(unique_keys):
            unique_keys = merge_unique([unique_keys, *buffer])
            buffer = []
    return merge_unique([unique_keys, *buffer]) if buffer else unique_keys


class ShingleSets:
    """Distinct lower-cased shingles per line, as sorted ``keys``: line index in the high bits, hash in the low bits.

    Long lines are hashed in pieces, so array sizes scale with the number of distinct shingles, not line length.
    """

    def __init__(self, lines: pa.Array, width: int, piece_chars: int = PIECE_CHARS):
        # Pad short lines to one shingle. Lines never contain line feeds, so the padding cannot collide with real text.
        texts = [line.lower().ljust(width, "\n") for line in as_strings(lines)]
        self.origins = np.arange(len(texts), dtype=np.uint64) << HASH_BITS
        self.keys = _distinct_keys(
            _shingle_keys(texts, self.origins, width, piece_chars)
        )
        self.starts = np.searchsorted(self.keys, self.origins)
        self.sizes = np.diff(self.starts, append=len(self.keys)).astype(np.int32)

    def rotated_bands(self, n_bands: int, band_rows: int) -> np.ndarray:
        """Return a digest per line and band of the first ``band_rows`` hashes from the band's hash ring offset."""
        band_offsets = np.arange(n_bands, dtype=np.uint64) * (2**HASH_BITS // n_bands)
        starts = self.starts[:, None]
        sizes = self.sizes[:, None]
        n_preceding = (
            np.searchsorted(self.keys, self.origins[:, None] | band_offsets) - starts
        )
        digests = band_offsets
        for step in range(band_rows):
            digests = mix64(
                digests + (self.keys[starts + (n_preceding + step) % sizes] << ROW_BITS)
            )
        return digests

    def independent_bands(
        self, line_mask: np.ndarray, n_bands: int, band_rows: int
    ) -> np.ndarray:
        """Return a MinHash digest per selected line and band, using independent hash functions for each band."""
        hashes = self.keys[np.repeat(line_mask, self.sizes)] << ROW_BITS
        sizes = self.sizes[line_mask]
        seeds = mix64(np.arange(1, n_bands * band_rows + 1, dtype=np.uint64)).reshape(
            band_rows, n_bands, 1
        )
        digests = np.zeros((n_bands, len(sizes)), np.uint64)
        for seed in seeds:
            min_hashes = np.minimum.reduceat(
                mix64(hashes ^ seed), np.cumsum(sizes) - sizes, axis=1
            )
            digests = mix64(digests + min_hashes)
        return digests.T

    def n_shared(self, other: "ShingleSets") -> np.ndarray:
        """Count the shingles each line shares with the line at the same index in ``other``."""
        shared_keys = np.intersect1d(self.keys, other.keys, assume_unique=True)
        return np.diff(
            np.searchsorted(shared_keys, self.origins), append=len(shared_keys)
        )

    def bitmaps(self) -> np.ndarray:
        """Return an XOR bitmap per line, in which each shingle toggles one bit."""
        words = np.zeros((len(self.sizes), BITMAP_WORDS), np.uint64)
        np.bitwise_xor.at(
            words,
            (self.keys >> HASH_BITS, (self.keys >> 6) % BITMAP_WORDS),
            1 << (self.keys & 63),
        )
        return words


class ArrayLineSimilarity(LineSimilarity):
    """Vectorized ``LineSimilarity`` for clusters that allow Python on the executors."""

    def _over_shingles(
        self, func: Callable[..., pa.Array], result_type: str, *columns: str
    ) -> Column:
        """Apply ``func`` to the ``ShingleSets`` of the given line columns, chunk by chunk, in an Arrow UDF."""
        width = self.shingle_chars

        def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
            chunks = chunk_rows(
                pc.binary_join_element_wise(*arrays, pa.scalar("", arrays[0].type)),
                CHUNK_BYTES,
            )
            return pa.concat_arrays(
                [
                    func(*(ShingleSets(array[rows], width) for array in arrays))
                    for rows in chunks
                ]
            )

        return F.arrow_udf(apply_in_chunks, result_type)(*columns)

    def with_signature(self, lines: DataFrame) -> DataFrame:
        n_bands = self.n_bands
        band_rows = self.band_rows
        fields = ["n_shingles", "buckets"]
        short_threshold = self.few_shingles

        def compute_signatures(shingles: ShingleSets) -> pa.Array:
            is_short = shingles.sizes <= short_threshold
            bands = np.pad(
                shingles.rotated_bands(n_bands, band_rows), ((0, 0), (0, n_bands))
            )
            bands[is_short, n_bands:] = shingles.independent_bands(
                is_short, n_bands, band_rows
            )
            return pa.StructArray.from_arrays(
                [shingles.sizes, as_lists(bands.view(np.int64))], fields
            )

        signature = self._over_shingles(
            compute_signatures, "n_shingles int, buckets array<long>", "line"
        )
        used_buckets = F.slice(
            "buckets",
            1,
            F.when(F.col("n_shingles") <= short_threshold, 2 * n_bands).otherwise(
                n_bands
            ),
        )
        return (
            with_struct_fields(lines, signature, fields)
            .withColumn("buckets", used_buckets)
            .drop("line")
        )

    def in_shared_buckets(self, members: DataFrame) -> DataFrame:
        sorted_members = members.repartition("bucket").sortWithinPartitions("bucket")
        return sorted_members.mapInArrow(_filter_repeated_buckets, members.schema)

    def _with_shared_count(self, pairs: DataFrame) -> DataFrame:
        n_shared = self._over_shingles(
            lambda a, b: pa.array(a.n_shared(b)), "long", "line_a", "line_b"
        )
        return pairs.withColumn("n_shared", n_shared)

    def with_sketch(self, lines: DataFrame) -> DataFrame:
        word_fields = [f"word_{i}" for i in range(BITMAP_WORDS)]

        def compute_sketches(shingles: ShingleSets) -> pa.Array:
            return pa.StructArray.from_arrays(
                [shingles.sizes, *shingles.bitmaps().view(np.int64).T],
                ["size", *word_fields],
            )

        schema = ", ".join(["size int", *(f"{field} long" for field in word_fields)])
        return lines.withColumn(
            "sketch", self._over_shingles(compute_sketches, schema, "line")
        ).drop("line")


def _filter_repeated_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop singleton buckets from rows sorted by bucket. Only the last row of a batch is carried over to the next."""
    carryover, carryover_is_repeat = [], False
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        buckets = batch["bucket"].to_numpy()
        is_repeat = np.append(carryover_is_repeat, buckets[1:] == buckets[:-1])
        yield batch[:-1].filter(is_repeat[:-1] | is_repeat[1:])
        carryover = [batch[-1:]]
        carryover_is_repeat = is_repeat[-1]
    if carryover_is_repeat:
        yield from carryover
