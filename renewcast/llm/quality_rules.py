"""Filter documents using fixed thresholds on text statistics and a calibrated probability.

The probability comes from a logistic regression on hashed word and character n-grams. Because it
is calibrated, its threshold keeps the same meaning when the model is retrained.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm import arrays
from renewcast.llm.arrays import Ragged
from renewcast.llm.hashed_features import Features, NGrams, characters, words
from renewcast.llm.text_model import (
    SparseRows,
    TextModel,
    Training,
    dual_coordinate_descent,
    fit_text_model,
)

NGRAM_COUNT_FEATURES = Features(
    (NGrams(words, (1, 2)), NGrams(characters, (3,), 16)), indicators=False
)
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Characters typical of markup, tables and decorative formatting.
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityThresholds:
    """A document must have at least ``min_words`` words, at most ``max_repeat_percent`` of them in
    repeated ``repeat_window``-word n-grams, and a probability of at least ``min_probability``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class LogisticRegression:
    """Logistic regression solver. ``cost`` weights the log loss relative to the L2 penalty."""

    cost: float = 10.0

    def best_dual(self, dual: float, margin: float, curvature: float) -> float:
        """Solve for the dual variable that equals ``cost`` times the error at the updated margin.

        The margin is found with Newton's method. Starting at the inflection point, 0, guarantees
        that it does not overshoot.
        """
        new_margin, step = 0.0, math.inf
        while abs(step) > 1e-6:
            new_dual = self.cost * (1 - math.tanh(new_margin / 2)) / 2
            residual = new_margin - margin - curvature * (new_dual - dual)
            step = residual / (1 + curvature * new_dual * (1 - new_dual / self.cost))
            new_margin -= step
        return new_dual

    def __call__(
        self, rows: SparseRows, signs: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Fit the weights."""
        return dual_coordinate_descent(rows, signs, num_features, self.best_dual)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    solver: LogisticRegression = LogisticRegression(),
    training: Training = Training(),
) -> TextModel:
    """Fit and calibrate the model; see :func:`renewcast.llm.text_model.fit_text_model`."""
    return fit_text_model(docs, labels, NGRAM_COUNT_FEATURES, solver, training)


def apply_quality_rules(
    docs: DataFrame,
    model: TextModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each document against the quality thresholds, without a shuffle.

    Adds the :func:`compute_text_statistics` columns, ``base_failed`` for documents that fail their
    thresholds, the model's ``probability``, and ``kept`` for documents that pass both checks.

    Thresholds are inclusive. Each text is evaluated independently and in full, so ids may be null
    and duplicate rows get the same result. Null or empty text has no words and fails. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS))
    def compute_stats(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(STATISTIC_COLUMNS), len(texts)), np.int64)
        for rows in arrays.iter_row_slices(texts):
            counts[:, rows] = compute_text_statistics(
                Ragged.of(texts[rows]), thresholds.repeat_window
            )
        return pa.StructArray.from_arrays(list(counts), STATISTIC_COLUMNS)

    stats = compute_stats("text")
    probability = model.probability(docs)
    n_words = stats["n_words"]
    is_repetitive = (
        100 * stats["n_repeat_words"] > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    return docs.withColumns(
        {
            **{name: stats[name] for name in STATISTIC_COLUMNS},
            "base_failed": base_failed,
            "probability": probability,
            "kept": ~base_failed & (probability >= thresholds.min_probability),
        }
    )


def compute_text_statistics(texts: Ragged, repeat_window: int) -> list[np.ndarray]:
    """Return per-text counts of words, code points in words, symbols, non-blank lines that
    duplicate an earlier line, and words covered by a repeated n-gram."""
    data = texts.values
    word_hashes = arrays.hash_words(texts)
    lines_per_text = (
        [line for line in texts[row].tobytes().split(b"\n") if line.strip()]
        for row in range(len(texts))
    )
    return [
        word_hashes.sizes,
        texts.sizes - texts.count(arrays.is_space(data) | arrays.is_continuation(data)),
        texts.count(_IS_SYMBOL.take(data)),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text]),
        word_hashes.count(_repeated_window_mask(word_hashes, repeat_window)),
    ]


def _repeated_window_mask(word_hashes: Ragged, window_size: int) -> np.ndarray:
    ngrams = arrays.hash_ngrams(word_hashes, window_size)
    row_indices, positions = arrays.enumerate_rows(ngrams.sizes)
    keys = ngrams.values + row_indices.view(np.uint64)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_indices = order[
        np.concatenate([duplicate_positions, duplicate_positions + 1])
    ]
    mask = np.zeros(len(word_hashes.values), bool)
    starts = (
        word_hashes.bounds[row_indices[repeated_indices]] + positions[repeated_indices]
    )
    for offset in range(window_size):
        mask[starts + offset] = True
    return mask
