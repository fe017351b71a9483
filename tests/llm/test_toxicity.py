"""Test toxicity features against reference values, and scores on held-out documents. The insults are synthetic."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starbasket.llm import jobs
from starbasket.llm.toxicity import fit_toxicity_model, with_toxicity
from starbasket.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    plain_texts,
    toxicity_features,
)
from tests.brute_force import create_materialized_df
from tests.llm.corpus import (
    documents,
    measure_peak_memory,
    generate_text,
    read_records,
    with_clashing_columns,
    write_corpus,
)


def compute_features(*texts: str | None) -> list[dict[str, float]]:
    values = toxicity_features(
        Lexicon({"blorf-": 50.0}), pa.array(texts, pa.string())
    ).to_pylist()
    return [dict(zip(FEATURES, row, strict=True)) for row in values]


def test_normalization_deobfuscates_words_and_drops_punctuation():
    normalized = plain_texts(
        pa.array(["1d10t! LOOOOSER, $cum$$$ in 2018", None, "good"])
    ).to_pylist()
    assert [text.split() for text in normalized] == [
        ["idiot", "loser", "scum", "in"],
        [],
        ["good"],
    ]


def test_features_of_short_insult_match_hand_computed_values():
    actual, adjacent, empty, null = compute_features(
        "YOU are a 1d10t, blorfing!", "moron", "", None
    )
    expected = {
        "strong_density": 2 / 5,
        "second_person_rate": 1 / 5,
        "addressed_density": 2 / 5,
        "second_person_closeness": 1 / 3,
        "capital_rate": 3 / 26,
        "shouted_rate": 1 / 5,
        "punctuation_rate": 2 / 26,
        "disguised_rate": 1 / 5,
        "obfuscated_density": 1 / 5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (adjacent["strong_density"], adjacent["second_person_closeness"]) == (1, 0)
    assert empty == null == dict.fromkeys(FEATURES, 0)


# Maps each raw word to its normalized form and lift.
WORD_VARIANTS = {
    "you": ("you", 0),
    "DU": ("du", 0),
    "fine": ("fine", 0),
    "FINE": ("fine", 0),
    "meh": ("meh", 4),
}
WORD_VARIANTS |= {
    "Ugh": ("ugh", 7),
    "1d10t": ("idiot", 12),
    "LOOOSER": ("loser", 12),
    "bl0rfing": ("blorfing", 50),
}


def compute_reference_features(words: list[str], text: str) -> dict[str, float]:
    lifts = [WORD_VARIANTS[word][1] for word in words]
    hits = [pos for pos, lift in enumerate(lifts) if lift >= 6]
    pronoun_positions = [
        pos for pos, word in enumerate(words) if WORD_VARIANTS[word][0] in ("you", "du")
    ]
    distances = [
        min((abs(hit - pos) for pos in pronoun_positions), default=math.inf)
        for hit in hits
    ]
    evidence = [math.log(max(lift / 3, 1)) for lift in lifts]
    is_leetspeak, is_elongated = (
        [bool(re.search(pattern, word)) for word in words]
        for pattern in (r"\d", r"(.)\1\1")
    )
    word_totals = {
        "weak_density": sum(lift >= 3 for lift in lifts),
        "fair_density": len(hits),
        "strong_density": sum(lift >= 12 for lift in lifts),
        "mean_evidence": sum(evidence),
        "second_person_rate": len(pronoun_positions),
        "addressed_density": sum(distance <= 5 for distance in distances),
        "shouted_rate": sum(word.isupper() and len(word) > 2 for word in words),
        "disguised_rate": sum(is_leetspeak),
        "stretched_rate": sum(is_elongated),
        "obfuscated_density": sum(
            is_leetspeak[hit] or is_elongated[hit] for hit in hits
        ),
    }
    char_patterns = {
        "capital_rate": "[A-Z]",
        "punctuation_rate": "[,!€]",
        "exclamation_rate": "!",
    }
    return {
        **{name: total / max(1, len(words)) for name, total in word_totals.items()},
        **{
            name: len(re.findall(pattern, text)) / max(1, len(text))
            for name, pattern in char_patterns.items()
        },
        "top_evidence": max((evidence[hit] for hit in hits), default=0),
        "passage_hits": max(
            (sum(start <= hit < start + 100 for hit in hits) for start in hits),
            default=0,
        ),
        "second_person_closeness": 1 / min(distances, default=math.inf),
    }


PIECES = st.lists(
    st.tuples(
        st.sampled_from(list(WORD_VARIANTS)),
        st.sampled_from([" ", ", ", "! ", " € ", "\n"]),
    )
)


@given(
    st.lists(st.tuples(PIECES, st.sampled_from([1, 12])), min_size=1, max_size=4),
    st.sampled_from([40, 10**6]),
)
@settings(deadline=None, max_examples=200)
def test_features_match_reference_regardless_of_chunk_size(samples, chunk_chars):
    token_lists = [tokens * n_repeats for tokens, n_repeats in samples]
    texts = [
        "".join(word + separator for word, separator in tokens)
        for tokens in token_lists
    ]
    lexicon = Lexicon({"blorf-": 50.0, "meh": 4.0, "ugh": 7.0})
    normalized = plain_texts(pa.array(texts), chunk_chars).to_pylist()
    assert [text.split() for text in normalized] == [
        [WORD_VARIANTS[word][0] for word, _ in tokens] for tokens in token_lists
    ]
    actual = toxicity_features(lexicon, pa.array(texts), chunk_chars).to_pylist()
    for values, tokens, text in zip(actual, token_lists, texts, strict=True):
        assert dict(zip(FEATURES, values)) == pytest.approx(
            compute_reference_features([word for word, _ in tokens], text)
        )


def test_processes_entire_50mb_text_with_bounded_memory():
    texts = pa.array(["you " + "quite fine " * 4_600_000 + "idiot"])
    actual, peak_bytes = measure_peak_memory(
        lambda: toxicity_features(Lexicon({}), texts).to_pylist()[0]
    )
    assert (
        dict(zip(FEATURES, actual, strict=True))["second_person_closeness"]
        == 1 / 9_200_001
    )
    assert peak_bytes < 3 * texts.nbytes


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_records(sample_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean(np.equal(predicted, label)) >= min_recall


def test_model_learns_lexicon_and_scores_edge_case_rows(spark):
    texts = [
        (n, generate_text(n, 30) + " qwyxx jjazk" * (n % 4 == 0)) for n in range(160)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)] * 2 + [
        (None, 1),
        (1, None),
        (900, 0),
        (901, 0),
        (999, 1),
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (None, generate_text("long", 40_000)),
        *[(902, f"{generate_text('new', 30)} QWYXX jj4zk")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, texts + edge_cases))
    model = fit_toxicity_model(
        docs, create_materialized_df(spark, labels, "doc_id long, toxic int"), n_trees=4
    )
    rows = with_toxicity(docs, model).collect()

    scores = {row.doc_id: row.score for row in rows}
    assert "qwyxx" in model.lexicon.lifts and len(rows) == len(texts + edge_cases)
    assert scores[900] == scores[901] < 0.5 and scores[None] < 0.5 < scores[902]
    assert {(row.features, row.margin) for row in rows} == {("mine", "mine")}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {
        row.doc_id
        for row in spark.range(40).toDF("doc_id").filter(jobs.in_fold(0, 5)).collect()
    }
    rows = [
        (n, "you idiot" if n in held_out else generate_text(n, 9), None, None)
        for n in range(40)
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[(n, int(n in held_out)) for n in range(40)]
    )
    assert held_out and {
        row.score for row in jobs.toxicity_scores(spark, data_dir).collect()
    } == {0}
