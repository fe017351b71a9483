"""Test spelling groups against a brute-force comparison of all word pairs. The misspellings are synthetic."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from starbasket.llm import trie
from starbasket.llm.jobs import spelling_groups
from starbasket.llm.spelling import (
    LATIN_WORD_PATTERN,
    find_spelling_variants,
    explode_words,
)
from starbasket.llm.trie import build_edge_table, one_edit_neighbours
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    n = len(os.path.commonprefix([a, b]))
    return a != b and (
        a[n + 1 :] == b[n + 1 :] or a[n:] == b[n + 1 :] or a[n + 1 :] == b[n:]
    )


def brute_force_corrections(counts: Counter) -> list[tuple]:
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    neighbours = {
        word: [candidate for candidate in counts if is_one_edit_apart(word, candidate)]
        for word in counts
    }
    top_candidates = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in top_candidates.items()
        if counts[candidate] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in sorted(counts.items())
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_trie_traversal_finds_all_pairs_at_edit_distance_one(request, session):
    rng = random.Random(0)
    words = {"".join(rng.choices("aaabbé😀", k=rng.randint(1, 6))) for _ in range(500)}
    df = create_materialized_df(
        request.getfixturevalue(session), list(zip([*words, "", None])), "word string"
    )
    actual = rows_of(one_edit_neighbours(df))
    assert sorted(actual) == sorted(
        pair for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    )


def test_non_branching_paths_are_compressed_to_single_edges(spark):
    edges_df = build_edge_table(
        create_materialized_df(
            spark, list(zip([">team", ">tea", ">tester", ">toast"])), "word string"
        )
    )
    assert sorted(rows_of(edges_df)) == [
        (">", "t", False, True),
        (">t", "e", False, True),
        (">t", "oast", True, False),
        (">te", "a", True, True),
        (">te", "ster", True, False),
        (">tea", "m", True, False),
    ]


def test_traversal_depth_is_bounded_for_very_long_words(spark, monkeypatch):
    levels, original_moves = [], trie._moves
    monkeypatch.setattr(
        trie, "_moves", lambda steps: levels.append(steps) or original_moves(steps)
    )
    long_word = generate_text("long", 1_000).replace(" ", "")
    words = [
        long_word,
        long_word[1:],
        long_word[:-1],
        f"{long_word[:2000]}X{long_word[2001:]}",
        f"{long_word[:2000]}XX{long_word[2002:]}",
        f"Y{long_word}Y",
    ]
    actual = rows_of(
        one_edit_neighbours(
            create_materialized_df(spark, list(zip(words)), "word string")
        )
    )
    assert sorted(actual) == sorted(
        pair for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    )
    assert len(levels) <= len(words)


def test_corrections_and_roots_are_chosen_by_word_frequency(spark):
    counts = Counter(
        colours=700,
        colors=140,
        colorz=28,
        kolorz=5,
        kolors=6,
        colour=141,
        rarely=4,
        short=9,
    )
    counts += Counter(bicker=50, wicker=50, ticker=10, Éclair=5, éclair=25, lonely=5)
    rows = [
        (n, f"{w.upper() if w.isascii() and n % 2 else w},7")
        for n, w in enumerate(counts.elements())
    ]
    rows += [
        (None, None),
        (1, ""),
        *[(None, "twice_twofold")] * 5,
        (2, "filler " * 50_000),
    ]
    counts += Counter(twofold=5, filler=50_000)

    actual = sorted(
        rows_of(
            find_spelling_variants(
                explode_words(with_clashing_columns(documents(spark, rows)))
            )
        )
    )
    assert actual == brute_force_corrections(counts)
    assert {
        ("kolorz", "colorz", "colours", 5, 2, 28),
        ("ticker", "bicker", "bicker", 10, 2, 50),
    } <= set(actual)


def test_job_groups_words_across_all_documents(spark, tmp_path):
    texts = [
        f"{generate_text(n % 40, 40)} {generate_text(n % 7, 30)}" for n in range(240)
    ]
    data_dir = write_corpus(
        tmp_path / "data",
        documents=[(n, text, None, None) for n, text in enumerate(texts)],
    )
    counts = Counter(re.findall(LATIN_WORD_PATTERN, " ".join(texts)))
    assert sorted(rows_of(spelling_groups(spark, data_dir))) == brute_force_corrections(
        counts
    )
    assert rows_of(spelling_groups(spark, write_corpus(tmp_path / "empty"))) == []
