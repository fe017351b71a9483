"""Language identification by one-versus-rest kernel ridge regression on a string kernel.

The Nystrom approximation expresses each language's decision function in terms of a few hundred landmark passages.
Training then only needs two small sums over the examples, aggregated in Spark, and scoring a batch of
texts takes two matrix products and no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.llm.batches import (
    as_strings,
    apply_text_udf,
    sum_over_batches,
    iter_text_chunks,
)
from starbasket.llm.rows import hash_fraction, with_struct_fields
from starbasket.llm.string_kernel import PASSAGE_CHARS, Landmarks
from starbasket.operators.ranking import top_n_per_group
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import literal_table

UNDETERMINED = "und"
MIN_LANDMARKS_PER_LANGUAGE = 4


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has shape (n_landmarks, n_languages)."""

    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        strings = as_strings(texts)
        labels = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        valid_rows = [
            row for row, text in enumerate(strings) if any(map(str.isalpha, text))
        ]
        if self.languages and valid_rows:
            outputs = (
                self.landmarks.kernel([strings[row] for row in valid_rows])
                @ self.weights
            )
            best = outputs.round(9).argmax(axis=1)
            labels[valid_rows], scores[valid_rows] = np.array(self.languages, object)[
                best
            ], _max_simplex_probability(outputs)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _max_simplex_probability(outputs: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex and return its largest probability."""
    descending = -np.sort(-outputs)
    shifts = (np.cumsum(descending, axis=1) - 1) / np.arange(1, outputs.shape[1] + 1)
    return (descending[:, 0] - shifts.max(axis=1)).clip(0, 1).round(6)


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 2_500,
    n_landmarks: int = 256,
    longest_gram: int = 3,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``max_examples`` distinct, untruncated texts per language.

    Rows with a null language or no letters are ignored. If no rows remain, the model is empty and predicts ``und``
    for every text. ``n_landmarks`` is split evenly across languages, and increased if needed to allow each one
    ``MIN_LANDMARKS_PER_LANGUAGE``. Each landmark is a passage taken from an example at a pseudo-random offset.
    """
    require_at_least(
        1, max_examples=max_examples, n_landmarks=n_landmarks, longest_gram=longest_gram
    )
    valid_docs = labelled_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    if not counts:
        return LanguageModel([])

    languages = sorted(language for language, _ in counts)
    examples = materialize(_sample_examples(valid_docs, counts, max_examples))
    landmark_docs = examples.filter(
        F.col("rank") <= max(n_landmarks // len(languages), MIN_LANDMARKS_PER_LANGUAGE)
    )
    start_sql = f"int(pmod(xxhash64(text, 1), greatest(1, length(text) - {PASSAGE_CHARS - 1}))) + 1"
    texts = sorted(
        text
        for (text,) in landmark_docs.selectExpr(
            f"substring(text, {start_sql}, {PASSAGE_CHARS})"
        ).collect()
    )
    landmarks = Landmarks(texts, longest_gram)

    repartitioned = examples.repartition(
        labelled_docs.sparkSession.sparkContext.defaultParallelism
    )
    sums = sum_over_batches(
        repartitioned,
        partial(_normal_equations, landmarks, languages),
        (len(texts), len(texts) + len(languages)),
    )
    gram, moments = np.hsplit(sums, [len(texts)])
    # Use least squares because duplicate landmarks make the system singular.
    weights = np.linalg.lstsq(
        gram + ridge * landmarks.kernel(texts), moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, landmarks, weights)


def _sample_examples(
    docs: DataFrame, counts: list[tuple[str, int]], max_examples: int
) -> DataFrame:
    """Sample the texts with the smallest hashes per language, pre-filtering by hash before any shuffle."""
    oversample_size = 1.2 * max_examples + 50
    fractions = literal_table(
        docs.sparkSession,
        [(lang, oversample_size / n) for lang, n in counts],
        "lang string, share double",
    )
    sampled = (
        docs.withColumn("draw", hash_fraction("text"))
        .join(F.broadcast(fractions), "lang")
        .filter("draw < share")
    )
    return top_n_per_group(
        sampled.select("lang", "text", "draw").distinct(),
        ["lang"],
        ["draw"],
        max_examples,
    )


def _normal_equations(
    landmarks: Landmarks, languages: list[str], batch: pa.RecordBatch
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-landmark kernel matrix and Y holds one-hot language labels."""
    total = 0
    for chunk in iter_text_chunks([batch]):
        kernel = landmarks.kernel(as_strings(chunk["text"]))
        targets = np.eye(len(languages))[
            pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
        ]
        total = total + kernel.T @ np.hstack([kernel, targets])
    return total


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its confidence ``score`` (0 to 1), predicted from the full ``text``.

    Texts that are null or have no letters get ``und`` with score 0. A text that resembles none of the n languages
    scores about 1/n, and ties go to the language that sorts first. Duplicate rows get the same prediction, and
    empty input returns no rows.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(model.predict, "lang_pred string, score double"),
        ["lang_pred", "score"],
    )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.05
) -> DataFrame:
    """Keep rows whose score is at least ``min_margin`` of the way from chance to 1, preserving the input schema.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    chance = 1 / len(model.languages)
    score = apply_text_udf(lambda texts: model.predict(texts).field("score"), "double")
    return docs.filter(score >= chance + min_margin * (1 - chance))
