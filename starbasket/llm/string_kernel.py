"""Blended-spectrum presence kernel: the number of distinct character n-grams, up to a maximum length, that two
passages share, normalized so that self-similarity is 1.

Presence features saturate on long texts, where one quoted sentence would count as much as the surrounding pages.
Each text is therefore split into passages, and its kernel value is their mean, weighted by letter count.
"""

from collections.abc import Sequence

import numpy as np

from starbasket.llm.characters import (
    HASH_MULTIPLIER,
    CodePointBuffer,
    folded,
    is_letter,
    mix64,
)

PASSAGE_CHARS = 2_048
PASSAGES_PER_PRODUCT = 256
GRAMS_PER_PRODUCT = 8_192
GRAM_BITS = 48
SPACE = ord(" ")


def split_passages(text: str) -> list[str]:
    """Split the text into the fewest roughly equal passages of at most ``PASSAGE_CHARS`` characters."""
    length = -(-len(text) // -(-len(text) // PASSAGE_CHARS)) if text else 1
    return [text[start : start + length] for start in range(0, len(text), length)]


def compute_ngram_spectra(
    texts: Sequence[str], longest_gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct n-gram in each text, plus the letter count per text.

    Texts are case-folded and normalized to a single space between words and at both ends.
    """
    characters = CodePointBuffer([f" {text}" for text in texts])
    codes = characters.map(
        lambda character: folded(character) if is_letter(character) else SPACE,
        np.uint64,
    )
    letter_mask = codes != SPACE
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[characters.starts] = True
    codes = codes[keep_mask]
    row_prefixes = (
        characters.rows_of(np.flatnonzero(keep_mask)).astype(np.uint64) << GRAM_BITS
    )

    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for offset in range(min(longest_gram, len(codes))):
        hashes = (hashes[:-1] + codes[offset:]) * HASH_MULTIPLIER
        start_prefixes = row_prefixes[: len(hashes)]
        keys.append(
            (start_prefixes | mix64(hashes) >> (64 - GRAM_BITS))[
                start_prefixes == row_prefixes[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    n_letters = np.add.reduceat(letter_mask, characters.starts, dtype=np.int64)
    return (keys >> GRAM_BITS).astype(np.intp), keys & (2**GRAM_BITS - 1), n_letters


class Landmarks:
    """Reference passages that texts are compared against, stored as a bit-packed n-gram by landmark matrix."""

    def __init__(self, texts: Sequence[str], longest_gram: int):
        landmark_idx, ngrams, _ = compute_ngram_spectra(texts, longest_gram)
        self.longest_gram = longest_gram
        self.grams, ngram_idx = np.unique(ngrams, return_inverse=True)
        self.presence = np.zeros((len(self.grams), -(-len(texts) // 8)), np.uint8)
        np.bitwise_or.at(
            self.presence,
            (ngram_idx, landmark_idx // 8),
            (128 >> landmark_idx % 8).astype(np.uint8),
        )
        self.norms = np.sqrt(np.bincount(landmark_idx))

    def __len__(self) -> int:
        return len(self.norms)

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel between each full text and each landmark. Texts with no letters get zeros."""
        passages = [
            (row, passage)
            for row, text in enumerate(texts)
            for passage in split_passages(text)
        ]
        weighted_sums = np.zeros((len(texts), len(self)))
        weights = np.zeros(len(texts))
        for offset in range(0, len(passages), PASSAGES_PER_PRODUCT):
            passage_rows, batch = zip(
                *passages[offset : offset + PASSAGES_PER_PRODUCT], strict=True
            )
            similarities, n_letters = self._passage_kernel(batch)
            rows, starts = np.unique(passage_rows, return_index=True)
            weighted_sums[rows] += np.add.reduceat(
                similarities * n_letters[:, None], starts
            )
            weights[rows] += np.add.reduceat(n_letters, starts)
        return weighted_sums / np.maximum(weights, 1)[:, None]

    def _passage_kernel(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        passage_idx, ngrams, n_letters = compute_ngram_spectra(texts, self.longest_gram)
        ngram_idx = np.searchsorted(self.grams, ngrams).clip(max=len(self.grams) - 1)
        in_vocab = self.grams[ngram_idx] == ngrams
        # Restrict the matrix products to n-grams present in both the passages and the landmarks.
        is_shared = np.bincount(ngram_idx[in_vocab], minlength=len(self.grams)) > 0
        shared_idx = np.flatnonzero(is_shared)
        presence = np.zeros((len(texts), len(shared_idx)), bool)
        presence[
            passage_idx[in_vocab], (np.cumsum(is_shared) - 1)[ngram_idx[in_vocab]]
        ] = True
        shared_counts = np.zeros((len(texts), len(self)))
        for offset in range(0, len(shared_idx), GRAMS_PER_PRODUCT):
            block = slice(offset, offset + GRAMS_PER_PRODUCT)
            landmark_presence = np.unpackbits(
                self.presence[shared_idx[block]], axis=1, count=len(self)
            )
            shared_counts += presence[:, block].astype(
                np.float32
            ) @ landmark_presence.astype(np.float32)
        return (
            shared_counts / np.outer(np.sqrt(np.bincount(passage_idx)), self.norms),
            n_letters,
        )
