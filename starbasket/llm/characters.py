"""Represent a chunk of texts as a single code point array for vectorized word and n-gram extraction."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Approximate piece length in characters. Texts are only split after a separator that no word or number contains.
PIECE_CHARS = 2**19
_WORD_SEPARATOR = re.compile(r"[\s;:?。、，]")


def is_letter(character: str) -> bool:
    """Check whether the character is a Unicode letter or a combining mark, which many scripts attach to letters."""
    return unicodedata.category(character)[0] in "LM"


def folded(character: str) -> int:
    """Return the code point of the case-folded character."""
    return (
        ord(character.casefold())
        if len(character.casefold()) == 1
        else ord(character.lower()[0])
    )


class CodePointBuffer:
    """Concatenated code points of multiple texts. A newline follows each text, so words never span two texts."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) + 1 for text in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table[self.codes]

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.starts), append=len(positions))
        return np.repeat(np.arange(len(counts)), counts)


class TextPieces(NamedTuple):
    """A batch of pieces, at most one per text, with their source ``rows`` and start ``offsets`` in those texts."""

    rows: np.ndarray
    offsets: np.ndarray
    characters: CodePointBuffer
    is_last: bool


def split_into_pieces(
    texts: Sequence[str], piece_chars: int = PIECE_CHARS
) -> Iterator[TextPieces]:
    """Yield the texts in order as batches of pieces, ending a batch whenever a long text is split between words."""
    rows, offsets, pieces = [], [], []
    for row, text in enumerate(texts):
        rows.append(row)
        offsets.append(0)
        while separator := _WORD_SEPARATOR.search(text, offsets[-1] + piece_chars):
            piece = text[offsets[-1] : separator.end()]
            yield TextPieces(
                np.array(rows),
                np.array(offsets),
                CodePointBuffer([*pieces, piece]),
                is_last=False,
            )
            rows = [row]
            offsets = [separator.end()]
            pieces = []
        pieces.append(text[offsets[-1] :])
    yield TextPieces(
        np.array(rows, np.int64),
        np.array(offsets, np.int64),
        CodePointBuffer(pieces),
        is_last=True,
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of equal non-zero values."""
    padded = np.pad(values, 1)
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    nonzero_runs = np.flatnonzero(values[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to unsigned 64-bit values so that high and low bits are equally well distributed."""
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return values ^ (values >> 29)


class SpanHashes:
    """64-bit polynomial hashes of arbitrary spans of a sequence, each computed from two prefix sums."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, HASH_MULTIPLIER))
        self._sums = np.pad(
            np.cumsum(values.astype(np.uint64, copy=False) * self._powers[:-1]), (1, 0)
        )
        self._unshift = np.uint64(pow(int(HASH_MULTIPLIER), -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unshift
        )


class WordTable:
    """Lookup table from case-folded words to numeric values, keyed by span hash. Unknown words map to 0."""

    SIEVE_BITS = 18

    def __init__(self, word_values: dict[str, float]):
        words = CodePointBuffer(list(word_values))
        hashes = SpanHashes(words.codes)(words.starts, words.starts + words.lengths - 1)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._numbers = np.array(list(word_values.values()))[order]
        # Most lookups miss, so prefilter on the high hash bits to skip the binary search.
        self._sieve = np.zeros(2**self.SIEVE_BITS, bool)
        self._sieve[hashes >> (64 - self.SIEVE_BITS)] = True

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        values = np.zeros(len(hashes), self._numbers.dtype)
        candidates = np.flatnonzero(self._sieve[hashes >> (64 - self.SIEVE_BITS)])
        indices = np.searchsorted(self._hashes, hashes[candidates]).clip(
            max=len(self._hashes) - 1
        )
        values[candidates] = np.where(
            self._hashes[indices] == hashes[candidates], self._numbers[indices], 0
        )
        return values
