"""Document quality classification using an SVM with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between the classes, and a linear model with
hinge loss is fitted to the scaled features by dual coordinate descent.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from renewcast.llm.hashed_features import (
    Features,
    NGrams,
    length_class,
    word_shapes,
    words,
)
from renewcast.llm.text_model import (
    SparseRows,
    TextModel,
    Training,
    dual_coordinate_descent,
    fit_text_model,
)

INDICATOR_FEATURES = Features(
    (
        NGrams(words, (1, 2)),
        NGrams(word_shapes, (1, 2, 3), 16),
        NGrams(length_class, (1,), 10),
    ),
    indicators=True,
)


@dataclass(frozen=True)
class NaiveBayesSvm:
    """NBSVM solver with inverse regularization strength ``cost`` and additive ``smoothing``."""

    cost: float = 1.0
    smoothing: float = 1.0

    def log_count_ratios(
        self, rows: SparseRows, labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Return the log ratio of each feature's relative frequency in class 1 versus class 0."""
        counts = np.zeros((2, n_features))
        for (indices, _), label in zip(rows, labels):
            counts[int(label > 0), indices] += 1
        seen = counts.any(axis=0)
        ratios = np.zeros(n_features)
        smoothed = counts[:, seen] + self.smoothing
        neg_freq, pos_freq = smoothed / smoothed.sum(axis=1, keepdims=True)
        ratios[seen] = np.log(pos_freq / neg_freq)
        return ratios

    def best_dual(self, dual: float, margin: float, curvature: float) -> float:
        """Return the dual value that brings a row's margin to 1, clipped to ``[0, cost]``."""
        return min(max(dual + (1 - margin) / curvature, 0.0), self.cost)

    def __call__(
        self, rows: SparseRows, labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Fit the SVM and scale its weights by the ratios so they apply to unscaled indicators."""
        ratios = self.log_count_ratios(rows, labels, n_features).astype(np.float32)
        scaled = [(indices, values * ratios[indices]) for indices, values in rows]
        return dual_coordinate_descent(
            scaled, labels, n_features, self.best_dual
        ) * np.append(ratios, 1)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    svm: NaiveBayesSvm = NaiveBayesSvm(),
    training: Training = Training(),
) -> TextModel:
    """Fit and calibrate the classifier; see :func:`renewcast.llm.text_model.fit_text_model`."""
    return fit_text_model(docs, labels, INDICATOR_FEATURES, svm, training)


def score_quality(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is high quality, without a shuffle.

    The score depends only on the full, untruncated text: identical texts and duplicate rows get the
    same score, ids may be null, and a null text is scored as empty. Other columns pass through, an
    existing ``score`` column is overwritten, and empty input returns no rows.
    """
    return docs.withColumn("score", model.probability(docs))
