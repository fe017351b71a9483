"""Normalize texts into templates with typed slots for numbers, names and units, and hash their sliding windows.

"Tom buys 5 kg of rice" and "Mary Ann buys twelve pounds of rice" have the same template. Case, punctuation
and whitespace are ignored. Names are detected by capitalization, which a duplicate may have lost, so every text
has two tokenizations: a *cased* one with name slots, and an uncased one that treats names as plain words. In
scripts written without spaces, each character and its combining marks form one token.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starbasket.llm.batches import as_lists, as_strings, iter_text_chunks
from starbasket.llm.characters import (
    HASH_MULTIPLIER,
    TextPieces,
    SpanHashes,
    WordTable,
    folded,
    split_into_pieces,
    is_letter,
    find_runs,
    mix64,
)

# Token kinds. Pronouns are slots because they vary with the name they refer to. Function words are never names.
WORD = 1
FUNCTION_WORD = 2
NUMBER = 3
UNIT = 4
NAME = 5
PRONOUN = 6

# English vocabulary by token kind.
VOCABULARY = {
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
        million billion dozen
    """,
    UNIT: "mm cm m km ft feet inches mg g kg lb lbs oz ml l mph kph percent celsius fahrenheit usd eur",
    PRONOUN: "he she him her his hers himself herself",
    FUNCTION_WORD: """
        a after an and at before but by each find for from how i if in it of on that the then there they this
        to we what when where which who why with you
    """,
}
# English units that are pluralized by appending "s".
COUNTED_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile acre
    gram kilogram ounce pound ton tonne liter litre gallon cup second minute hour day week month year
    cent dollar euro rupee degree
"""
UNIT_SIGNS = "%°"
# Unicode character name prefixes for scripts written without spaces.
UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)
# Temporary character classes for these scripts, used only to find token boundaries.
_UNSPACED_LETTER, _UNSPACED_MARK = 7, 8

# Windows with fewer plain words are too generic as templates, so their slot values must also match.
MIN_PLAIN_WORDS = 2

WINDOW_SCHEMA = (
    "cased boolean, template long, position long, n_tokens long, "
    "span_start long, span_end long, tokens array<long>, kinds array<byte>"
)


def get_word_kind_table() -> WordTable:
    kinds = {word: kind for kind, words in VOCABULARY.items() for word in words.split()}
    return WordTable(
        kinds
        | {
            unit + suffix: UNIT
            for unit in COUNTED_UNITS.split()
            for suffix in ("", "s")
        }
    )


def _classify_character(character: str) -> int:
    if is_letter(character):
        if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS):
            return _UNSPACED_LETTER if character.isalpha() else _UNSPACED_MARK
        return WORD
    if character.isnumeric():
        return NUMBER
    return (
        UNIT
        if character in UNIT_SIGNS or unicodedata.category(character) == "Sc"
        else 0
    )


class WindowShape(NamedTuple):
    """Token window spec. ``literal`` windows are uncased with no slots; ``entire`` windows span the full text."""

    length: int
    literal: bool = False
    entire: bool = False


@dataclass(frozen=True)
class Reading:
    """Tokenization of a batch of texts: each token's row, character offsets, kind and case-folded hash."""

    cased: bool
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    @property
    def columns(self) -> tuple[np.ndarray, ...]:
        return self.rows, self.starts, self.ends, self.kinds, self.values

    def after(self, previous: "Reading") -> "Reading":
        return Reading(
            self.cased,
            *map(np.concatenate, zip(previous.columns, self.columns, strict=True))
        )

    def since(self, start: int) -> "Reading":
        return Reading(self.cased, *(column[start:] for column in self.columns))

    def with_whole_slots(self) -> "Reading":
        """Merge each run of name tokens or number tokens into one slot. No-op for uncased tokenizations."""
        if not self.cased:
            return self
        rows, starts, ends, kinds, values = self.columns
        is_continuation = (kinds == NAME) | (kinds == NUMBER)
        is_continuation[1:] &= (kinds[1:] == kinds[:-1]) & (rows[1:] == rows[:-1])
        is_continuation[:1] = False
        first_idx = np.flatnonzero(~is_continuation)
        last_idx = np.flatnonzero(~np.roll(is_continuation, -1))
        merged_hashes = np.diff(np.pad(np.cumsum(values)[last_idx], (1, 0)))
        return Reading(
            True,
            rows[first_idx],
            starts[first_idx],
            ends[last_idx],
            kinds[first_idx],
            merged_hashes,
        )

    def window_hashes(self, length: int, literal: bool = False) -> np.ndarray:
        """Compute the template hash of every complete sliding window of ``length`` tokens."""
        n_windows = max(0, len(self.kinds) - length + 1)
        is_plain = (self.kinds <= FUNCTION_WORD) | literal
        symbols = np.where(is_plain, self.values, self.kinds.astype(np.uint64))
        hashes = np.full(n_windows, self.cased, np.uint64)
        n_plain = np.zeros(n_windows, np.int16)
        for offset in range(length):
            hashes *= HASH_MULTIPLIER
            hashes += symbols[offset : offset + n_windows]
            n_plain += is_plain[offset : offset + n_windows]
        generic_idx = np.flatnonzero(n_plain < MIN_PLAIN_WORDS)
        for offset in range(length):
            hashes[generic_idx] = (
                hashes[generic_idx] * HASH_MULTIPLIER
                + self.values[generic_idx + offset]
            )
        return mix64(hashes)


def tokenize_pieces(
    pieces: TextPieces, word_kinds: WordTable
) -> tuple[Reading, Reading]:
    """Return the uncased and cased tokenizations, without merging multi-token slots."""
    characters = pieces.characters
    classes = characters.map(_classify_character, np.int8)
    is_digit = classes == NUMBER
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    classes[
        between_digits[np.isin(characters.codes[between_digits], [ord("."), ord(",")])]
    ] = NUMBER
    # Alternate between the two temporary classes so that each letter starts a new run.
    unspaced_idx = np.flatnonzero(classes >= _UNSPACED_LETTER)
    classes[unspaced_idx] = (
        _UNSPACED_LETTER + np.cumsum(classes[unspaced_idx] == _UNSPACED_LETTER) % 2
    )
    starts, ends = find_runs(classes)
    classes[unspaced_idx] = WORD
    piece_idx = characters.rows_of(starts)
    hashes = SpanHashes(characters.map(folded, np.uint64))(starts, ends)
    kinds = np.maximum(classes[starts], word_kinds[hashes].astype(np.int8))
    cased_kinds = np.where(
        (kinds == WORD) & characters.map(str.isupper, bool)[starts],
        np.int8(NAME),
        kinds,
    )
    offsets = (pieces.offsets - characters.starts)[piece_idx]
    positions = pieces.rows[piece_idx], starts + offsets, ends + offsets
    return Reading(False, *positions, kinds, hashes), Reading(
        True, *positions, cased_kinds, hashes
    )


def _iter_overlapping_tokenizations(
    texts: Sequence[str], word_kinds: WordTable, overlap: int, piece_chars: int
) -> Iterator[tuple[Reading, int, np.ndarray]]:
    """Tokenize piece by piece, yielding the tokens, the number finalized and the preceding token count per text.

    The trailing ``overlap`` tokens carry over to the next piece, where the last one may still be extended.
    """
    carryover = {}
    token_offsets = {cased: np.zeros(len(texts), np.int64) for cased in (False, True)}
    for pieces in split_into_pieces(texts, piece_chars):
        for tokens in tokenize_pieces(pieces, word_kinds):
            cased = tokens.cased
            tokens = (
                tokens.after(carryover[cased]) if cased in carryover else tokens
            ).with_whole_slots()
            n_finalized = (
                len(tokens.rows)
                if pieces.is_last
                else max(0, len(tokens.rows) - overlap)
            )
            yield tokens, n_finalized, token_offsets[cased]
            token_offsets[cased] = token_offsets[cased] + np.bincount(
                tokens.rows[:n_finalized], minlength=len(texts)
            )
            carryover[cased] = tokens.since(n_finalized)


def template_windows(
    shapes: Sequence[WindowShape],
    is_wanted: Callable[[np.ndarray], np.ndarray] | None,
    piece_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the windows of ``text`` that pass ``is_wanted``, as the other input columns followed by ``WINDOW_SCHEMA``.

    Texts longer than ``piece_chars`` characters are processed in overlapping pieces. This produces the same windows,
    but ``n_tokens`` counts only the tokens processed so far.
    """
    word_kinds = get_word_kind_table()
    overlap = max(shape.length for shape in shapes)
    for chunk in iter_text_chunks(batches):
        for tokens, n_finalized, token_offsets in _iter_overlapping_tokenizations(
            as_strings(chunk["text"]), word_kinds, overlap, piece_chars
        ):
            row_starts = np.searchsorted(tokens.rows, np.arange(len(chunk) + 1))
            n_tokens = token_offsets + np.diff(row_starts)
            for length, literal, entire in (
                shape for shape in shapes if not (shape.literal and tokens.cased)
            ):
                hashes = tokens.window_hashes(length, literal)[:n_finalized]
                window_starts = (
                    np.flatnonzero(is_wanted(hashes))
                    if is_wanted
                    else np.arange(len(hashes))
                )
                window_starts = window_starts[
                    tokens.rows[window_starts]
                    == tokens.rows[window_starts + length - 1]
                ]
                if entire:
                    window_starts = window_starts[
                        n_tokens[tokens.rows[window_starts]] == length
                    ]
                rows = tokens.rows[window_starts]
                token_idx = window_starts[:, None] + np.arange(length)
                passthrough = chunk.drop_columns("text").take(rows)
                windows = {
                    "cased": np.full(len(window_starts), tokens.cased),
                    "template": hashes[window_starts].view(np.int64),
                    "position": token_offsets[rows] + window_starts - row_starts[rows],
                    "n_tokens": n_tokens[rows],
                    "span_start": tokens.starts[window_starts],
                    "span_end": tokens.ends[window_starts + length - 1],
                    "tokens": as_lists(tokens.values[token_idx].view(np.int64)),
                    "kinds": as_lists(tokens.kinds[token_idx]),
                }
                yield pa.record_batch(
                    dict(
                        zip(passthrough.column_names, passthrough.columns, strict=True)
                    )
                    | windows
                )
