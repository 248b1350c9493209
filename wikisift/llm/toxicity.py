"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Texts are scored by their per-word log-likelihood ratio. Most n-grams are too rare to be informative
about a class, so independently trained models would differ on them through sampling noise alone.
Counts are therefore pooled across classes: each class starts from its prior share of an n-gram's
count and moves towards its observed share only as far as the labels support. A bigram backs off to
the share of its last word, and a unigram to the overall class share.

N-grams are counted once per text and near-duplicates count as one text, so a single repetitive
document or heavily duplicated post cannot bias the model.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.llm.arrays import sigmoid
from wikisift.llm.corpus import (
    materialize_with_stats,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from wikisift.llm.kneser_ney import KneserNeyModels, StoredModels
from wikisift.llm.ngram_counts import (
    MAX_CLASS_MODEL_BYTES,
    FOLDS,
    NGRAM_BYTES,
    NgramTables,
    count_ngrams,
    deduplicate_examples,
)
from wikisift.operators.skew import fits_broadcast, skew_join
from wikisift.sources.scratch import discard

# Log ratios of short texts are noisy, so smooth each text with this many non-toxic pseudo-words.
_PRIOR_WORDS = 50
# Ratios beyond this many nats per word are log-scaled so that outliers do not flatten the calibration curve.
_LINEAR_RANGE = 0.01


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of a log ratio's deviation from ``usual``, the non-toxic baseline."""

    usual: float
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        ratios: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        prior: float,
        counts: np.ndarray | None = None,
    ) -> "Calibration":
        """Fit the calibration curve. ``counts`` is the number of texts per entry and defaults to 1."""
        counts = np.ones(len(labels), np.int64) if counts is None else counts
        baseline = (
            _median(ratios[labels == 0], counts[labels == 0])
            if (labels == 0).any()
            else 0.0
        )
        return cls(
            baseline,
            *_fit_logistic_curve(
                cls(baseline)._excess(ratios, lengths), labels, counts, prior
            )
        )

    def probabilities(self, ratios: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._excess(ratios, lengths) + self.intercept)

    def _excess(self, ratios: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.arcsinh(
            (ratios - self.usual) * lengths / (lengths + _PRIOR_WORDS) / _LINEAR_RANGE
        )


@dataclass(frozen=True)
class ToxicityModel:
    language_models: KneserNeyModels | StoredModels
    calibration: Calibration


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    class_bytes: int = MAX_CLASS_MODEL_BYTES,
    will_score: bool = False
) -> ToxicityModel:
    """Train n-gram models on all documents with ``(doc_id, toxic)`` labels and calibrate on held-out folds.

    Exact and near-duplicates within a class count once. Null and conflicting labels are ignored.
    With only one class, all texts get the same score; with no labels, they all score 0.5.

    ``class_bytes`` is the approximate memory budget per class and does not affect the scores. Models
    that fit can be pickled. Larger ones spill to a scratch table scoped to this Spark application.

    Set ``will_score`` if the same DataFrame, a scan or a materialized table, will be passed to
    ``with_toxicity_score`` next. A table-backed model then reuses one n-gram lookup for both
    calibration and scoring.
    """
    if class_bytes < 0:
        raise ValueError("class_bytes must not be negative")
    valid_labels, label_stats = materialize_with_stats(
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("least"), F.max("toxic").alias("label"))
        .filter("least = label")
        .select("doc_id", F.col("label").cast("int"))
    )
    texts = documents.select("doc_id", sanitized_text())
    if fits_broadcast(documents.sparkSession, label_stats["rows"], 0):
        labelled = texts.join(F.broadcast(valid_labels), "doc_id")
    else:
        cast_doc_id = F.col("doc_id").try_cast(texts.schema["doc_id"].dataType)
        labelled = skew_join(
            texts, valid_labels.withColumn("doc_id", cast_doc_id), "doc_id", "inner"
        )
    examples, stats = deduplicate_examples(labelled.drop("doc_id"))

    counts = count_ngrams(examples, class_bytes)
    if will_score and isinstance(counts, NgramTables):
        # Texts are read from ``documents`` from here on, so drop the materialized copy to free disk space.
        hashed, _ = materialize_with_stats(
            examples.select("label", "fold", F.xxhash64("text").alias("text_hash"))
        )
        discard(examples)
        examples = hashed
    folds = [examples.filter(F.col("fold") == n) for n in range(FOLDS)]
    if isinstance(counts, NgramTables):
        models = StoredModels(counts, class_bytes // NGRAM_BYTES)
        discard(counts.words, counts.bigrams)
        if will_score:
            models.look_ahead(documents, folds)
        without_fold = models.without_fold
    else:
        without_fold = partial(KneserNeyModels, counts)

    held_out = (
        without_fold(n).with_log_ratio(fold, "words") for n, fold in enumerate(folds)
    )
    calibration = _calibrate(
        reduce(DataFrame.union, held_out),
        (stats["positives"] + 1) / (stats["rows"] + 2),
    )
    discard(valid_labels, examples)
    return ToxicityModel(without_fold(None), calibration)


def _calibrate(held_out: DataFrame, prior: float) -> Calibration:
    """Fit the calibration on the bin means of a fine histogram whose size is independent of the row count."""
    ratio_bin = F.floor(100 * F.asinh(F.col("log_ratio") / _LINEAR_RANGE) + 0.5)
    length_bin = F.floor(50 * F.col("words") / (F.col("words") + _PRIOR_WORDS))
    histogram = (
        held_out.groupBy(
            "label", ratio_bin.alias("strength"), length_bin.alias("trust")
        )
        .agg(F.avg("log_ratio"), F.avg("words"), F.count("*"))
        .toArrow()
        .sort_by([(name, "ascending") for name in ("label", "strength", "trust")])
    )
    labels, _, _, ratios, lengths, counts = (
        column.to_numpy() for column in histogram.columns
    )
    return Calibration.fit(ratios, lengths, labels, prior, counts)


def _median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    middle_ranks = [(counts.sum() - 1) // 2, counts.sum() // 2]
    return float(
        values[
            order[np.searchsorted(np.cumsum(counts[order]), middle_ranks, "right")]
        ].mean()
    )


def _fit_logistic_curve(
    raw_scores: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: float
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method, reweighting the classes to match the toxic rate ``prior``."""
    class_counts = np.bincount(labels, counts, 2)
    params = np.array([0.0, np.log(prior / (1 - prior))])
    if not class_counts.all():
        return tuple(params.tolist())
    features = np.column_stack([raw_scores, np.ones(len(labels))])
    weights = (np.array([1 - prior, prior]) / class_counts)[labels] * counts
    targets = np.array([1 / (class_counts[0] + 2), 1 - 1 / (class_counts[1] + 2)])[
        labels
    ]
    step_sizes = 0.5 ** np.arange(12)
    for _ in range(50):
        probs = sigmoid(features @ params)
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        candidates = params - np.outer(step_sizes, step)
        logits = candidates @ features.T
        params = candidates[
            ((np.logaddexp(0, logits) - targets * logits) @ weights).argmin()
        ]
    return tuple(params.tolist())


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` (per-word log-likelihood ratio) and ``score`` (probability of being toxic).

    Null texts and texts with no words get a ratio of 0 and the score of a typical non-toxic text.
    Each row is scored independently on its full text, regardless of id, so duplicate rows get
    identical results. Empty input returns an empty result. Existing ``log_ratio`` and ``score``
    columns are overwritten; all other columns are preserved.
    A table-backed model reads the input several times, so pass a scan or a materialized table.
    """
    calibration = model.calibration
    word_count_col = temp_column_name()

    @F.arrow_udf("double")
    def score(ratios: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            calibration.probabilities(ratios.to_numpy(), lengths.to_numpy())
        )

    scored = model.language_models.with_log_ratio(documents, word_count_col)
    return with_struct_fields(
        scored, F.struct(score("log_ratio", word_count_col).alias("score"))
    ).drop(word_count_col)
