"""Quality classifier based on pooled word vectors, a two-layer network and temperature scaling.

For temperature scaling, see Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural
networks" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.llm.arrays import to_list_array, sigmoid
from wikisift.llm.batches import map_texts
from wikisift.llm.corpus import labelled_sample
from wikisift.llm.word_vectors import WordVectors, learn_word_vectors

# One of these folds is held out of training to calibrate the temperature.
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.2, 20, 101)
_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.001


@dataclass
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.mean) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(features)[2] / self.temperature)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
    ) -> "Network":
        """Minimise log loss with Adam. With no training examples, the network always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
        weights = [
            hidden_weights,
            np.zeros(hidden_units),
            np.zeros(hidden_units),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH)
            gradients = network._gradients(
                features[batch_indices], labels[batch_indices]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                gradient = gradient + _WEIGHT_DECAY * weight
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._forward(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.weights[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            hidden.T @ errors,
            errors.sum(),
        ]

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Set the temperature to the value that minimises log loss on held-out examples."""
        if len(labels):
            # Label smoothing prevents overconfidence on a small, perfectly separated calibration set.
            targets = (labels * len(labels) + 1) / (len(labels) + 2)
            logits = self._forward(features)[2] / _TEMPERATURES[:, None]
            losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
            self.temperature = float(_TEMPERATURES[losses.argmin()])


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all ``documents`` and a classifier on ``(doc_id, quality)`` labels.

    The classifier is trained on the pooled vectors of at most ``max_examples`` distinct labelled
    texts. Null and conflicting labels are ignored. If no labels remain, every score is 0.5.
    """
    vectors = learn_word_vectors(documents)
    n_features = vectors.pooled_size
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool_vectors(chunk: pa.RecordBatch) -> list[pa.Array]:
        pooled = broadcast_vectors.value.pooled(chunk["text"])
        return [to_list_array(np.arange(len(pooled) + 1) * n_features, pooled.ravel())]

    examples = (
        map_texts(
            labelled_sample(documents, labels, "quality", max_examples),
            pool_vectors,
            "pooled array<float>",
        )
        .select(F.xxhash64("text").alias("text_hash"), "label", "pooled")
        .dropDuplicates(["text_hash", "label"])
        .orderBy("text_hash", "label")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    targets = examples["label"].to_numpy().astype(float)
    is_held_out = examples["text_hash"].to_numpy() % _CALIBRATION_FOLDS == 0
    network = Network.fit(
        features[~is_held_out], targets[~is_held_out], hidden_units, seed
    )
    network.calibrate(features[is_held_out], targets[is_held_out])
    return QualityModel(vectors, network)


def with_quality_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality.

    Null texts and texts with no words are scored as the zero vector. Each row is scored
    independently on its full text, regardless of id, so duplicate rows get identical results.
    Empty input returns an empty DataFrame. An existing ``score`` column is overwritten; all other
    input columns are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        return [
            broadcast_model.value.network.probabilities(
                broadcast_model.value.vectors.pooled(chunk["text"])
            )
        ]

    return map_texts(documents, score_chunk, "score double")
