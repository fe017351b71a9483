"""Test the string kernel against a reference implementation and the language classifier on held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from starbasket.llm import jobs
from starbasket.llm.language import (
    fit_language_model,
    filter_by_language_confidence,
    with_language,
)
from starbasket.llm.string_kernel import Landmarks
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    read_records,
    with_clashing_columns,
    write_corpus,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "12 + 3 😀",
    "これは日本語の文章です",
    generate_text(1, 60, "bb") + " " + generate_text(2, 40_000),
    generate_text(3, 4, "bb"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 5 + i, lang), lang)
        for i in range(60)
        for lang in ("aa", "bb")
    ]
    invalid_rows = [(None, "cc"), ("1", "cc"), ("x", None)]
    return fit_language_model(
        create_materialized_df(
            spark, rows * 2 + invalid_rows, "text string, lang string"
        )
    )


def test_kernel_counts_shared_distinct_ngrams():
    def extract_ngrams(text: str) -> set[str]:
        return {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    normalized_by_text = {
        "Abab, ÉTÉ!": " abab été ",
        "ba 12 été": " ba été ",
        "x": " x ",
        "𝐀b\0ab": " 𝐀b ab ",
    }
    ngram_sets = [
        extract_ngrams(normalized) for normalized in normalized_by_text.values()
    ]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets[:3]]
        for a in ngram_sets
    ]
    assert np.allclose(
        Landmarks(list(normalized_by_text)[:3], 3).kernel(list(normalized_by_text)),
        expected,
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        row.doc_id
        for row in spark.range(40).toDF("doc_id").filter(jobs.in_fold(2, 4)).collect()
    }
    rows = [
        (n, generate_text(n, 30, lang), lang, None)
        for n in range(40)
        for lang in ["bb" if n in held_out_ids else "aa"]
    ]
    predictions = jobs.document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert held_out_ids and {row.lang_pred for row in predictions.collect()} == {"aa"}


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    docs = with_clashing_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    rows = with_language(docs, model).orderBy("doc_id").collect()
    assert model.languages == ["aa", "bb"]
    assert [(row.lang_pred, row.score, row.result) for row in rows[:3]] == [
        ("und", 0, "mine")
    ] * 3
    assert [row.lang_pred for row in rows[4:]] == ["aa", "bb"]
    assert rows_of(filter_by_language_confidence(docs, model)) == rows_of(
        docs.filter("doc_id >= 4")
    )


def test_predictions_are_independent_of_batching(model):
    texts = pa.array([*EDGE_CASE_TEXTS[:4], "er", "ein", "th"])
    assert model.predict(texts).to_pylist() == [
        model.predict(texts[i : i + 1])[0].as_py() for i in range(7)
    ]


def test_model_without_labels_predicts_undetermined_and_drops_only_letterless_texts(
    spark,
):
    docs = create_materialized_df(
        spark, [("some words", None), ("42", None)], "text string, lang string"
    )
    model = fit_language_model(docs)
    assert {row.lang_pred for row in with_language(docs, model).collect()} == {"und"}
    assert rows_of(filter_by_language_confidence(docs, model)) == [("some words", None)]


def fit_model(spark, rows: list[tuple[str, str]], **kwargs):
    return fit_language_model(
        create_materialized_df(spark, rows, "text string, lang string"), **kwargs
    )


def predict_languages(model, texts: list[str]) -> list[str]:
    return model.predict(pa.array(texts)).field("lang_pred").to_pylist()


def test_scores_match_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    def compute_kernel(left: list[str], right: list[str]) -> np.ndarray:
        ngrams = {
            t: {f" {t} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
            for t in left + right
        }
        shared_counts = np.array(
            [[len(ngrams[a] & ngrams[b]) for b in right] for a in left]
        )
        return shared_counts / np.sqrt(
            np.outer([len(ngrams[a]) for a in left], [len(ngrams[b]) for b in right])
        )

    rows = [
        (generate_text(seed, 8, lang), lang)
        for seed in range(15)
        for lang in ("aa", "bb")
    ]
    train_texts = [text for text, _ in rows]
    test_texts = [
        f"{generate_text(-n, n)} {generate_text(-n, 7 - n, 'bb')}" for n in range(1, 7)
    ]
    class_scores = compute_kernel(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel(train_texts, train_texts) + 0.1 * np.eye(30),
        [[1, 0], [0, 1]] * 15,
    )
    predictions = fit_model(spark, rows, ridge=0.1).predict(pa.array(test_texts))
    assert predictions.field("lang_pred").to_pylist() == [
        ("aa", "bb")[i] for i in class_scores.argmax(axis=1)
    ]
    assert np.allclose(
        predictions.field("score"),
        np.minimum(1, (1 + np.ptp(class_scores, axis=1)) / 2),
        atol=1e-5,
    )


def test_distinguishes_300_languages(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{i}": [chr(0x4E00 + offset) for offset in rng.sample(range(900), 6)]
        for i in range(300)
    }
    rows = [
        ("".join(rng.choices(letters, k=40)), lang)
        for _ in range(3)
        for lang, letters in alphabets.items()
    ]
    assert predict_languages(
        fit_model(spark, rows[300:]), [text for text, _ in rows[:300]]
    ) == list(alphabets)


def test_learns_language_that_follows_long_common_prefix(spark):
    prefix = "одно и то же вступление " * 100
    rows = [
        (prefix + generate_text(seed, 900, lang), lang)
        for seed in range(12)
        for lang in ("aa", "bb")
    ]
    predictions = (
        fit_model(spark, rows)
        .predict(pa.array([generate_text("new", 60, lang) for lang in ("aa", "bb")]))
        .to_pylist()
    )
    assert [row["lang_pred"] for row in predictions if row["score"] > 0.9] == [
        "aa",
        "bb",
    ]


def test_breaks_language_ties_alphabetically(spark):
    rows = [
        (generate_text(seed, 20), lang) for seed in range(5) for lang in ("zz", "mm")
    ]
    assert set(
        predict_languages(
            fit_model(spark, rows), [generate_text(-seed, 20) for seed in range(9)]
        )
    ) == {"mm"}
