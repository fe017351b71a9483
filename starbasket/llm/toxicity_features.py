"""Vectorized extraction of dense toxicity features for a batch of texts. Long texts are processed in pieces."""

import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa

from starbasket.llm.batches import as_lists, as_strings
from starbasket.llm.characters import (
    PIECE_CHARS,
    CodePointBuffer,
    SpanHashes,
    WordTable,
    folded,
    split_into_pieces,
    is_letter,
    find_runs,
)

# Common English insults and profanity, included even if they never appear in the labelled texts.
INSULTS = """
    asshole bastard bitch bullshit crap cretin dumb dumbass fuck fucker fucking idiot idiotic idiots imbecile
    jerk loser losers moron morons scum scumbag shit stupid
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

# Leetspeak characters used to evade word filters, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}

# A lexicon entry ending in this marker is matched as a word prefix.
STEM_MARK = "-"
STEM_LENGTHS = (5, 7)
# Minimum lift for a word to count as weak, fair or strong evidence. INSULTS are always strong.
WEAK, FAIR, STRONG = 3.0, 6.0, 12.0
PROXIMITY_WORDS = 5
PASSAGE_WORDS = 100

FEATURES = """
    weak_density fair_density strong_density mean_evidence top_evidence passage_hits
    second_person_rate addressed_density second_person_closeness
    capital_rate shouted_rate punctuation_rate exclamation_rate disguised_rate stretched_rate obfuscated_density
""".split()


class Lexicon:
    """Words and stems with their lift: the ratio of observed to expected occurrences in toxic texts."""

    def __init__(self, lifts: dict[str, float]):
        self.lifts = lifts | {word: max(STRONG, lifts.get(word, 0)) for word in INSULTS}
        self.words = WordTable(
            {
                term: lift
                for term, lift in self.lifts.items()
                if not term.endswith(STEM_MARK)
            }
        )
        self.stems = WordTable(
            {
                term[:-1]: lift
                for term, lift in self.lifts.items()
                if term.endswith(STEM_MARK)
            }
        )
        self.second_person = WordTable(dict.fromkeys(SECOND_PERSON, 1))


class NormalizedWords:
    """Case-folded, deobfuscated words: ``St00pid`` becomes ``stoopid`` and ``looooser`` becomes ``loser``."""

    def __init__(self, characters: CodePointBuffer):
        letter_mask = characters.map(is_letter, bool)
        starts, ends = find_runs(characters.map(LEET_SUBSTITUTIONS.__contains__, bool))
        # One or two leetspeak characters are part of a word if a letter follows. Trailing ones are punctuation.
        is_leet_run = (ends - starts <= 2) & letter_mask[ends]
        leet_mask = np.zeros_like(letter_mask)
        leet_mask[starts[is_leet_run]] = leet_mask[ends[is_leet_run] - 1] = True
        in_word = letter_mask | leet_mask
        codes = np.where(
            in_word,
            characters.map(lambda c: folded(LEET_SUBSTITUTIONS.get(c, c)), np.uint32),
            ord(" "),
        )
        repeat_mask = in_word & (codes == np.roll(codes, 1))
        elongation_mask = repeat_mask & (
            np.roll(repeat_mask, 1) | np.roll(repeat_mask, -1)
        )

        self.raw_starts, self.raw_ends = find_runs(in_word)
        self.rows = characters.rows_of(self.raw_starts)
        self.disguised, self.stretched = self._words_at(leet_mask), self._words_at(
            elongation_mask
        )
        self.codes = codes[~elongation_mask]
        self.starts, self.ends = find_runs(in_word[~elongation_mask])
        self.text_starts = characters.starts - np.searchsorted(
            np.flatnonzero(elongation_mask), characters.starts
        )

    def _words_at(self, char_mask: np.ndarray) -> np.ndarray:
        word_mask = np.zeros(len(self.raw_starts), bool)
        word_mask[
            np.searchsorted(self.raw_ends, np.flatnonzero(char_mask), "right")
        ] = True
        return word_mask

    def lifts_and_pronouns(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's maximum lift over exact and stem matches, and a mask of second-person pronouns."""
        span_hashes = SpanHashes(self.codes)
        word_hashes = span_hashes(self.starts, self.ends)
        lifts = lexicon.words[word_hashes]
        for length in STEM_LENGTHS:
            idx = np.flatnonzero(self.ends - self.starts >= length)
            lifts[idx] = np.maximum(
                lifts[idx],
                lexicon.stems[span_hashes(self.starts[idx], self.starts[idx] + length)],
            )
        return lifts, lexicon.second_person[word_hashes] > 0


def plain_texts(texts: pa.Array, piece_chars: int = PIECE_CHARS) -> pa.Array:
    """Normalize the words in each text and replace all other characters with spaces."""
    normalized = [[] for _ in range(len(texts))]
    for pieces in split_into_pieces(as_strings(texts), piece_chars):
        words = NormalizedWords(pieces.characters)
        for row, codes in zip(
            pieces.rows,
            np.split(words.codes.astype("<u4"), words.text_starts[1:]),
            strict=False,
        ):
            normalized[row].append(codes.tobytes().decode("utf-32-le"))
    return pa.array(["".join(parts) for parts in normalized], pa.string())


def toxicity_features(
    lexicon: Lexicon, texts: pa.Array, piece_chars: int = PIECE_CHARS
) -> pa.ListArray:
    """Compute ``FEATURES`` for each text. Null and empty texts get all zeros.

    Each piece contributes only its sums and the positions of its lexicon hits and pronouns, so the result does
    not depend on where a text is split.
    """
    word_sums, char_sums = (defaultdict(lambda: np.zeros(len(texts))) for _ in range(2))
    strings, n_words, matches = as_strings(texts), np.zeros(len(texts), np.int64), []
    for pieces in split_into_pieces(strings, piece_chars):
        words = NormalizedWords(pieces.characters)
        rows = pieces.rows[words.rows]
        is_upper = pieces.characters.map(str.isupper, bool)
        lifts, is_pronoun = words.lifts_and_pronouns(lexicon)
        for name, values in _word_features(words, lifts, is_pronoun, is_upper).items():
            nonzero = np.flatnonzero(values)
            word_sums[name] += np.bincount(rows[nonzero], values[nonzero], len(texts))
        for name, values in _character_features(pieces.characters, is_upper).items():
            char_sums[name][pieces.rows] += np.add.reduceat(
                values, pieces.characters.starts, dtype=np.int64
            )
        # Put the row index in the high 32 bits so that words from different texts never count as nearby.
        positions = n_words.sum() + np.arange(len(rows)) + (rows << 32)
        matches.append(
            (positions[lifts >= FAIR], lifts[lifts >= FAIR], positions[is_pronoun])
        )
        n_words += np.bincount(rows, minlength=len(texts))

    hits, hit_lifts, pronoun_positions = map(np.concatenate, zip(*matches, strict=True))
    distances = _distance_to_nearest(hits, pronoun_positions)
    word_sums["addressed_density"] = np.bincount(
        hits[distances <= PROXIMITY_WORDS] >> 32, minlength=len(texts)
    )
    n_characters = np.array([len(text) for text in strings])

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, hits >> 32, values)
        return maxima

    features = {
        **{name: total / np.maximum(n_words, 1) for name, total in word_sums.items()},
        **{
            name: total / np.maximum(n_characters, 1)
            for name, total in char_sums.items()
        },
        "top_evidence": max_per_text(_lift_to_evidence(hit_lifts)),
        "passage_hits": max_per_text(
            np.searchsorted(hits, hits + PASSAGE_WORDS) - np.arange(len(hits))
        ),
        "second_person_closeness": max_per_text(
            np.where(distances < 2**31, 1 / np.maximum(distances, 1), 0)
        ),
    }
    return as_lists(np.column_stack([features[name] for name in FEATURES]))


def _lift_to_evidence(lifts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(lifts / WEAK, 1))


def _word_features(
    words: NormalizedWords,
    lifts: np.ndarray,
    is_pronoun: np.ndarray,
    is_upper: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return per-word values for the features that are averaged over a text's words."""
    is_long = words.raw_ends - words.raw_starts > 2
    return {
        "weak_density": lifts >= WEAK,
        "fair_density": lifts >= FAIR,
        "strong_density": lifts >= STRONG,
        "mean_evidence": _lift_to_evidence(lifts),
        "second_person_rate": is_pronoun,
        "shouted_rate": is_upper[words.raw_starts]
        & is_upper[words.raw_ends - 1]
        & is_long,
        "disguised_rate": words.disguised,
        "stretched_rate": words.stretched,
        "obfuscated_density": (lifts >= FAIR) & (words.disguised | words.stretched),
    }


def _character_features(
    characters: CodePointBuffer, is_upper: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-character values for the features that are averaged over a text's characters."""
    return {
        "capital_rate": is_upper,
        "punctuation_rate": characters.map(
            lambda c: unicodedata.category(c)[0] in "PS", bool
        ),
        "exclamation_rate": characters.codes == ord("!"),
    }


def _distance_to_nearest(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    targets = np.concatenate([[-(2**61)], targets, [2**61]])
    next_idx = np.searchsorted(targets, positions)
    return np.minimum(targets[next_idx] - positions, positions - targets[next_idx - 1])
