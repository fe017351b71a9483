"""Find all pairs of 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, summing to ``distance - m + 1``.
Any two fingerprints within the distance then meet the threshold of at least one partition (Qin et al., "GPH:
Similarity Search in Hamming Space", ICDE 2018). This holds for any such allocation, so each fingerprint uses
its own lowest-cost thresholds: it skips partitions where its value is a hot key and compensates with a larger
search radius in others. Cost estimates therefore affect only performance, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.llm.batches import sum_over_batches
from starbasket.operators.skew import lookup_join, tiled_join
from starbasket.sources.scratch import materialize

N_BITS = 64
# Maximum width of a sub-partition (piece). Candidate counts are estimated from per-piece histograms.
PIECE_BITS = 12
# Approximate cost of shuffling one probe, measured in candidate comparisons.
PROBE_COST = 8
# Target number of fingerprints per task when a large bucket is split across tasks.
TILE_ROWS = 2_048
PROBES_PER_BATCH = 2**19


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, N_BITS)


def _enumerate_masks(bits: list[int] | range, n_set: int) -> list[int]:
    """Return every bitmask with exactly ``n_set`` of the given bits set."""
    return [sum(1 << bit for bit in subset) for subset in combinations(bits, n_set)]


def bit_correlations(fingerprints: DataFrame, n_rows: int) -> np.ndarray:
    """Compute the absolute pairwise correlation between bit positions across all fingerprints."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = _bit_matrix(_fingerprints_to_numpy(batch)).astype(np.float64)
        return bits.T @ bits

    joint_probs = sum_over_batches(
        fingerprints, count_cooccurrences, (N_BITS, N_BITS)
    ) / max(n_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the bit most correlated with the partition so far.

    This concentrates skew in a few partitions, which fingerprints with hot keys can then skip.
    """
    unassigned, parts = list(range(N_BITS)), []
    for n_remaining in range(n_parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // n_remaining):
            part.append(
                unassigned.pop(
                    correlations[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each row by dynamic programming over the partitions.

    ``costs[row, part, t + 1]`` is the cost of threshold t, where t ranges from -1 to the distance.
    """
    n_rows, n_parts, n_choices = costs.shape
    min_costs = costs[:, 0]
    choices = [np.broadcast_to(np.arange(n_choices), (n_rows, n_choices))]
    for part in range(1, n_parts):
        total_costs = np.full((n_rows, n_choices, n_choices), np.inf)
        for choice in range(n_choices):
            total_costs[:, choice:, choice] = (
                min_costs[:, : n_choices - choice] + costs[:, part, choice, None]
            )
        min_costs = total_costs.min(axis=2)
        choices.append(total_costs.argmin(axis=2))
    thresholds = np.empty((n_rows, n_parts), int)
    budget = np.full(n_rows, n_choices - 1)
    for part in reversed(range(n_parts)):
        choice = choices[part][np.arange(n_rows), budget]
        thresholds[:, part], budget = choice - 1, budget - choice
    return thresholds


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and per-piece selectivity tables (the fraction of rows at each distance from each value)."""

    distance: int
    n_rows: int
    parts: list[list[int]]
    pieces: list[tuple[int, np.ndarray]]
    shares: list[np.ndarray]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, distance: int, n_parts: int | None = None
    ) -> "ProbePlan":
        n_rows = fingerprints.count()
        # A partition's key space should roughly match the row count, so larger tables get fewer, wider partitions.
        n_parts = n_parts or min(
            distance + 1, max(2, N_BITS // max(1, n_rows.bit_length()))
        )
        parts = group_bits(bit_correlations(fingerprints, n_rows), n_parts)
        pieces = [
            (part_idx, bits)
            for part_idx, part in enumerate(parts)
            for bits in np.array_split(part, -(-len(part) // PIECE_BITS))
        ]

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            values = _piece_values(pieces, _fingerprints_to_numpy(batch))
            return np.stack(
                [np.bincount(piece, minlength=2**PIECE_BITS) for piece in values]
            )

        freqs = sum_over_batches(
            fingerprints, compute_histograms, (len(pieces), 2**PIECE_BITS)
        ) / max(n_rows, 1)
        selectivities = [
            _selectivity_by_distance(row, len(bits), distance)
            for row, (_, bits) in zip(freqs, pieces, strict=True)
        ]
        return cls(distance, n_rows, parts, pieces, selectivities)

    def part_masks(self) -> np.ndarray:
        return np.array(
            [sum(1 << bit for bit in part) for part in self.parts], np.uint64
        )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the candidate and probe cost of each threshold, assuming a partition's pieces are independent."""
        radii = range(self.distance + 1)
        distance_probs = np.zeros((len(fingerprints), len(self.parts), len(radii)))
        distance_probs[:, :, 0] = 1
        values = _piece_values(self.pieces, fingerprints)
        for (part, _), selectivity, value in zip(
            self.pieces, self.shares, values, strict=True
        ):
            prev_probs = distance_probs[:, part].copy()
            piece_probs = selectivity[value]
            for radius in radii:
                distance_probs[:, part, radius] = (
                    prev_probs[:, : radius + 1] * piece_probs[:, radius::-1]
                ).sum(axis=1)
        n_probes = np.array(
            [[comb(len(part), radius) for radius in radii] for part in self.parts],
            float,
        )
        costs = np.cumsum(self.n_rows * distance_probs + PROBE_COST * n_probes, axis=2)
        return np.pad(costs, ((0, 0), (0, 0), (1, 0)))

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield probe rows for each fingerprint: every ``key`` within its threshold for each ``part``."""
        for batch in batches:
            fingerprints = _fingerprints_to_numpy(batch)
            thresholds = allocate_thresholds(self.costs(fingerprints))
            for part, mask in enumerate(self.part_masks()):
                for radius in range(thresholds[:, part].max(initial=-1) + 1):
                    flip_masks = np.array(
                        _enumerate_masks(self.parts[part], radius), np.uint64
                    )
                    queries = fingerprints[thresholds[:, part] >= radius]
                    for chunk in np.array_split(
                        queries, 1 + len(queries) * len(flip_masks) // PROBES_PER_BATCH
                    ):
                        keys = (
                            ((chunk & mask)[:, None] ^ flip_masks)
                            .ravel()
                            .view(np.int64)
                        )
                        sources = np.repeat(chunk, len(flip_masks)).view(np.int64)
                        yield pa.record_batch(
                            {
                                "part": np.full(len(keys), part, np.int32),
                                "key": keys,
                                "high": sources,
                            }
                        )


def _piece_values(
    pieces: list[tuple[int, np.ndarray]], fingerprints: np.ndarray
) -> list[np.ndarray]:
    matrix = _bit_matrix(fingerprints)
    return [matrix[:, bits] @ (1 << np.arange(len(bits))) for _, bits in pieces]


def _selectivity_by_distance(
    freqs: np.ndarray, n_bits: int, distance: int
) -> np.ndarray:
    values = np.arange(2**n_bits)
    selectivity = np.zeros((2**n_bits, distance + 1))
    for radius in range(distance + 1):
        for flip_mask in _enumerate_masks(range(n_bits), radius):
            selectivity[:, radius] += freqs[values ^ flip_mask]
    return selectivity


def hamming_pairs(
    fingerprints: DataFrame, distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return all (``low``, ``high``) pairs within ``distance``. Expects materialized, unique ``fingerprint`` values."""
    plan = ProbePlan.fit(fingerprints, distance, n_parts)
    keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(mask)
            for mask in plan.part_masks().view(np.int64).tolist()
        )
    )
    index = fingerprints.select(
        F.posexplode(keys).alias("part", "key"), F.col("fingerprint").alias("low")
    )
    probes = fingerprints.mapInArrow(plan.probes, "part int, key long, high long")

    join_keys = ["part", "key"]
    tile_counts = index.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("n_tiles")
    )
    hot_keys = materialize(tile_counts.filter("n_tiles > 1"))
    probes, index = (
        lookup_join(df, hot_keys, join_keys, "left", skewed_like=index)
        for df in (probes, index)
    )
    candidates = tiled_join(probes, index, join_keys, F.ifnull("n_tiles", F.lit(1)))
    return (
        candidates.filter(f"low < high AND bit_count(low ^ high) <= {distance}")
        .select("low", "high")
        .distinct()
    )
