"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A *window* is a substring with a fixed byte length. Its *anchor* is its minimizer (Roberts et al., 2004): the
smallest hash among its substrings of ``anchor_bytes`` bytes, which depends only on the window's contents.
Adjacent windows usually share an anchor, and a *segment* is the byte range covered by such a run of windows.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starbasket.llm.batches import as_bytes
from starbasket.llm.characters import HASH_MULTIPLIER

SEGMENTS_SCHEMA = (
    "array<struct<anchor: bigint, start: int, stop: int, recurs: boolean>>"
)
# Number of windows hashed per chunk, which bounds the working arrays regardless of text length.
STRETCH = 2**15


@dataclass(frozen=True)
class Anchors:
    window_bytes: int
    anchor_bytes: int

    @property
    def n_choices(self) -> int:
        """Number of candidate anchors per window, which is also the maximum number of windows per segment."""
        return self.window_bytes - self.anchor_bytes + 1

    def longer(self) -> "Anchors":
        """Return a copy with longer, more selective anchors. Repeated calls converge on the full window length."""
        return Anchors(
            self.window_bytes, self.window_bytes - (self.n_choices - 1) // 16
        )

    def segments(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into segments, with every window in exactly one segment.

        A segment can contain duplicate windows only if its anchor repeats within it, as flagged by ``recurs``.
        """
        texts = as_bytes(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        text_starts = bounds[:-1]
        last_window_starts = bounds[1:] - self.window_bytes
        run_starts, anchors, recurs = self._runs(
            np.frombuffer(b"".join(texts), np.uint8)
        )

        splits = np.unique(
            np.concatenate(
                [
                    run_starts,
                    text_starts,
                    np.maximum(text_starts, last_window_starts + 1),
                ]
            )
        )
        rows = np.searchsorted(text_starts, splits[:-1], side="right") - 1
        n_segments = -(-np.diff(splits) // self.n_choices) * (
            splits[:-1] <= last_window_starts[rows]
        )
        run = np.repeat(np.arange(len(rows)), n_segments)
        starts = (
            splits[run]
            + (np.arange(len(run)) - (np.cumsum(n_segments) - n_segments)[run])
            * self.n_choices
        )
        stops = (
            np.minimum(starts + self.n_choices, splits[run + 1]) + self.window_bytes - 1
        )

        fields = {
            "anchor": anchors[np.searchsorted(run_starts, starts, side="right") - 1],
            "start": (starts - text_starts[rows[run]]).astype(np.int32),
            "stop": (stops - text_starts[rows[run]]).astype(np.int32),
            "recurs": np.logical_or.reduceat(recurs, starts),
        }
        offsets = np.searchsorted(rows[run], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and anchor of each run of windows that share an anchor, plus a recurrence mask.

        The mask marks positions where the anchor slides out of the window but occurs again in the next window.
        """
        run_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.int64)]
        recurs = np.zeros(len(data), bool)
        for start in range(0, len(data) - self.window_bytes + 1, STRETCH):
            # Consecutive chunks overlap by one window.
            hashes = self._hashes(data[start : start + STRETCH + self.window_bytes])
            minimizers = _sliding_minima(hashes, self.n_choices)
            unchanged = minimizers[1:] == minimizers[:-1]
            recurs[start : start + len(unchanged)] = unchanged & (
                hashes[: len(unchanged)] == minimizers[:-1]
            )
            change_indices = np.flatnonzero(np.append(start == 0, ~unchanged))
            run_starts.append(start + change_indices)
            anchors.append(minimizers[change_indices])
        return np.concatenate(run_starts), np.concatenate(anchors), recurs

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the hash multiplier (from exponent 1) and of its modular inverse (from exponent 0)."""
        size = STRETCH + self.window_bytes
        inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
        return (
            np.cumprod(np.full(size, HASH_MULTIPLIER)),
            np.cumprod(np.full(size, inverse)) * HASH_MULTIPLIER,
        )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of every substring of length ``anchor_bytes``."""
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        shifted = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        return (shifted * inverse_powers[: len(shifted)]).view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
