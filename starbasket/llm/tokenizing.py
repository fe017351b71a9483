"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level tokenizer never merges across word boundaries, so a text can be split into segments at those
boundaries and their token ids concatenated. Caching the ids per segment makes encoding several times faster.
All other tokenizers receive unsplit texts.
"""

from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

# A worker clears its token cache once it exceeds this size.
CACHE_BYTES = 160 * 2**20
# Python overhead per cache entry, excluding the bytes of the segment and its token ids.
ENTRY_BYTES = 130
PIECES_PER_CALL = 4_096


class Encoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_words = _respects_word_boundaries(self.tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def largest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. No special tokens are added."""
        data = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = (
            _word_end_mask(data) if self.cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[0] = is_boundary[text_ends] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        segments = segments.dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._ids_of(distinct), pa.large_binary()).take(
            segments.indices
        )
        _, offsets, ids = encoded.buffers()
        id_ends = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, text_ends)] // 4
        )
        return np.frombuffer(ids, np.uint32, id_ends[-1]), id_ends

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), PIECES_PER_CALL):
            batch_indices = cache_misses[batch_start : batch_start + PIECES_PER_CALL]
            strings = [segments[i].decode(errors="replace") for i in batch_indices]
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            for i, encoding in zip(batch_indices, encodings, strict=True):
                encoded[i] = self._known[segments[i]] = array(
                    "I", encoding.ids
                ).tobytes()
                self._known_bytes += ENTRY_BYTES + len(segments[i]) + len(encoded[i])
        return encoded


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _word_end_mask(token.content.encode()).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_end_mask(data: bytes) -> np.ndarray:
    """Return a mask of guaranteed word ends over the offsets 0 to ``len(data)``, inclusive.

    A word ends before a space or line feed that is not preceded by whitespace, and between an ASCII letter and
    a comma or period.
    """
    padded = np.frombuffer(b"   " + data + b"\0", np.uint8)
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    next_byte = padded[3:]
    # Non-ASCII whitespace in UTF-8 is either two bytes with lead byte 0xC2, or three with lead byte 0xE1 to 0xE3.
    maybe_after_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    before_whitespace = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    before_punctuation = (next_byte == ord(",")) | (next_byte == ord("."))
    return (before_whitespace & ~maybe_after_whitespace) | (
        before_punctuation & after_letter
    )
