"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The feature lexicon is learned from the labels, so it adapts to the languages of the corpus. A text would
look more toxic under a lexicon fitted on that same text. To avoid this target leakage, the examples are split
into folds and each fold's features use an out-of-fold lexicon. One fold is also held out from tree training
for calibration.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.llm.batches import as_matrix, apply_text_udf
from starbasket.llm.rows import unused_column_name
from starbasket.llm.toxicity_features import (
    STEM_LENGTHS,
    STEM_MARK,
    WEAK,
    Lexicon,
    plain_texts,
    toxicity_features,
)
from starbasket.sources.scratch import materialize

N_FOLDS = 5
# Smaller leaves would overfit to noise in the few toxic texts that the lexicon misses.
LEAF_EXAMPLES = 20
# Approximate total weight of the training examples during calibration. This stabilizes a small
# holdout fold and has little effect on a large one.
PRIOR_EXAMPLES = 300
# Use few partitions: the feature table is small, and each level of each tree runs a job over all of them.
EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If either class had no examples, it has no trees and always predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 15,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_examples`` documents, using the ``toxic`` column of ``labels``.

    Labels with a null ``doc_id`` or ``toxic`` are ignored. Identical texts are deduplicated into one example, which
    is toxic if any of their labels is. If several texts share an id, only one is used. The lexicon includes every
    word and stem in the examples with sufficient lift, so ``max_examples`` also bounds its size.
    """
    require_at_least(1, max_examples=max_examples, n_trees=n_trees, depth=depth)
    examples = materialize(_sample_examples(docs, labels, max_examples))
    counts = np.zeros((N_FOLDS, 2))
    for fold, label, n in examples.groupBy("fold", "label").count().collect():
        counts[fold, label] = n
    prior = float(counts[:, 1].sum() / max(counts.sum(), 1))
    if not counts.sum(axis=0).all():
        return ToxicityModel(prior)

    lexicon, oof_lexicons = _build_lexicons(examples)
    fold_dfs = [
        examples.filter(F.col("fold") == fold).select(
            "fold", "draw", "label", _feature_vector(oof_lexicon).alias("features")
        )
        for fold, oof_lexicon in enumerate(oof_lexicons)
    ]
    # A deterministic row order makes training reproducible.
    features_df = materialize(reduce(DataFrame.union, fold_dfs)).coalesce(
        -(-int(counts.sum()) // EXAMPLES_PER_TASK)
    )
    features_df = features_df.sortWithinPartitions("draw")
    can_hold_out = bool(counts[1:].sum(axis=0).all())
    is_holdout = (F.col("fold") == 0) & F.lit(can_hold_out)
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=depth,
        maxBins=128,
        stepSize=0.3,
        checkpointInterval=-1,
    )
    min_leaf_size = int(np.clip(counts.sum(axis=0).min() // 4, 1, LEAF_EXAMPLES))
    trees = (
        gbt.setMinInstancesPerNode(min_leaf_size)
        .setSeed(0)
        .fit(features_df.filter(~is_holdout))
    )

    weight = (
        F.when(is_holdout, 1.0)
        .otherwise(min(1.0, PRIOR_EXAMPLES / float(counts.sum())))
        .alias("weight")
    )
    calibration = IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, weightCol="weight"
    ).fit(trees.transform(features_df).select("label", "rawPrediction", weight))
    return ToxicityModel(prior, lexicon, trees, calibration)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples with ``text``, ``label`` and ``fold``. Sampling by id avoids shuffling unsampled texts."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("label")
    )
    sample = materialize(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    texts = docs.select("doc_id", F.ifnull("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns(
            {"draw": F.xxhash64("text"), "fold": F.pmod(F.xxhash64("text"), N_FOLDS)}
        )
    )


def _build_lexicons(examples: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Return the lexicon fitted on all examples and the out-of-fold lexicon for each fold."""
    repartitioned = examples.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    words = repartitioned.select(
        F.expr("fold * 2 + label").alias("cell"),
        F.explode(
            F.array_distinct(F.split(apply_text_udf(plain_texts, "string"), " "))
        ).alias("word"),
    ).filter("word != ''")
    counts = materialize(words.groupBy("word", "cell").count())
    totals = np.zeros((N_FOLDS, 2))
    for cell, n in counts.groupBy("cell").agg(F.sum("count")).collect():
        totals.flat[cell] = n

    stems = ", ".join(
        f"if(length(word) >= {n}, left(word, {n}) || '{STEM_MARK}', NULL)"
        for n in STEM_LENGTHS
    )
    terms = counts.selectExpr(
        "cell", "count", f"explode(array(word, {stems})) AS term"
    ).dropna()
    cells = [
        F.sum(F.expr(f"if(cell = {cell}, count, 0)")) for cell in range(totals.size)
    ]
    lift = _lift(sum(cells[0::2]), sum(cells[1::2]), totals.sum(axis=0))
    # Excluding a fold can increase a term's lift, so also collect terms somewhat below the WEAK threshold.
    candidates = (
        terms.groupBy("term")
        .agg(F.array(*cells).alias("cells"), lift.alias("lift"))
        .filter(f"lift > {WEAK / 2}")
    )
    collected = candidates.select("term", "cells").toArrow()
    vocabulary = np.array(collected["term"].to_pylist(), object)
    fold_counts = (
        as_matrix(collected["cells"]).reshape(-1, N_FOLDS, 2)
        if len(collected)
        else np.zeros((0, N_FOLDS, 2))
    )

    def build_lexicon(fold_mask: np.ndarray) -> Lexicon:
        lifts = _lift(
            *fold_counts[:, fold_mask].sum(axis=1).T, totals[fold_mask].sum(axis=0)
        )
        return Lexicon(
            dict(
                zip(
                    vocabulary[lifts >= WEAK],
                    lifts[lifts >= WEAK].tolist(),
                    strict=True,
                )
            )
        )

    return build_lexicon(np.ones(N_FOLDS, bool)), [
        build_lexicon(mask) for mask in ~np.eye(N_FOLDS, dtype=bool)
    ]


def _lift(
    n_clean: Column | np.ndarray, n_toxic: Column | np.ndarray, totals: np.ndarray
) -> Column | np.ndarray:
    """Return the smoothed ratio of a term's count in toxic texts to the count expected from its rate in clean texts."""
    return (n_toxic + 1) / (n_clean * float(totals[1] / max(totals[0], 1)) + 1)


def _feature_vector(lexicon: Lexicon) -> Column:
    return array_to_vector(
        apply_text_udf(partial(toxicity_features, lexicon), "array<double>")
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic.

    Null text is scored as empty, and identical texts get identical scores. No other column affects the score.
    Empty input returns no rows.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.prior))
    features_col, margin_col, score_col = (
        unused_column_name(docs, name) for name in ("features", "margin", "calibrated")
    )
    trees = (
        model.trees.copy().setFeaturesCol(features_col).setRawPredictionCol(margin_col)
    )
    trees = trees.setProbabilityCol("").setPredictionCol("")
    calibration = (
        model.calibration.copy().setFeaturesCol(margin_col).setPredictionCol(score_col)
    )
    scored = calibration.transform(
        trees.transform(docs.withColumn(features_col, _feature_vector(model.lexicon)))
    )
    return scored.withColumn("score", F.col(score_col)).drop(
        features_col, margin_col, score_col
    )
