"""Fit and calibrate a linear model on the hashed n-grams of labelled texts."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.llm import arrays
from renewcast.llm.arrays import Ragged
from renewcast.llm.checkpoints import checkpoint
from renewcast.llm.hashed_features import Features
from renewcast.sources.filesystem import temporary_scope

SparseRows = Sequence[tuple[np.ndarray, np.ndarray]]

# Maps sparse rows, label signs and the feature count to one weight per feature, with the bias last.
Solver = Callable[[SparseRows, np.ndarray, int], np.ndarray]

_MAX_EPOCHS = 50
_TOLERANCE = 0.01


@dataclass(frozen=True)
class Training:
    """Training settings. At most ``max_rows`` labelled documents are sampled by hashing their ids.

    One in ``calibrate_every`` is held out for calibration. The rest are fitted in shards of about
    ``shard_bytes`` of text, one shard per task, and the weights are averaged.
    """

    max_rows: int = 20_000
    calibrate_every: int = 5
    shard_bytes: int = 12 << 20
    seed: int = 0

    def __post_init__(self):
        if min(self.max_rows, self.shard_bytes) < 1 or self.calibrate_every < 2:
            raise ValueError(
                "Training needs rows, bytes per shard, and rows besides calibration"
            )


@dataclass(frozen=True, eq=False)
class TextModel:
    """Linear model weights (bias last) and the calibration that maps margins to log-odds."""

    features: Features
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, docs: DataFrame) -> Column:
        """Return the log-odds of label 1 for each row's full ``text``, scored in Arrow batches."""
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def compute_margins(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            margins = np.zeros(len(texts))
            for rows in arrays.iter_row_slices(texts):
                margins[rows] = features.dot(Ragged.of(texts[rows]), weights)
            return pa.array(margins + weights[-1])

        return compute_margins(F.make_valid_utf8("text")) * self.slope + self.intercept

    def probability(self, docs: DataFrame) -> Column:
        """Return the calibrated probability of label 1."""
        return 1 / (1 + F.exp(-self.log_odds(docs)))


def fit_text_model(
    docs: DataFrame,
    labels: DataFrame,
    features: Features,
    solver: Solver,
    training: Training,
) -> TextModel:
    """Fit a text-only classifier to ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    Null labels, conflicting labels and labels with no matching document are ignored, and duplicate
    ids count once. With no labels, every probability is 0.5.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        texts = shard["text"].combine_chunks()
        batches = (Ragged.of(texts[rows]) for rows in arrays.iter_row_slices(texts))
        rows = [row for batch in batches for row in features.rows(batch)]
        weights = solver(rows, 2.0 * shard["label"].to_numpy() - 1, features.width)
        nonzero = np.flatnonzero(weights)
        return pa.table({"feature": nonzero, "weight": weights[nonzero] * len(rows)})

    with temporary_scope():
        sample = checkpoint(
            _sample_labelled_docs(docs, labels, training), "labelled-texts"
        )
        is_calibration = F.pmod("draw", F.lit(training.calibrate_every)) == 0
        train_docs = sample.filter(~is_calibration)
        num_rows, total_bytes = train_docs.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        shard_id = F.pmod(
            F.xxhash64("draw"),
            F.lit(math.ceil((total_bytes or 1) / training.shard_bytes)),
        )
        shards = train_docs.withColumn("shard", shard_id).groupBy("shard")
        shard_weights = shards.applyInArrow(fit_shard, "feature bigint, weight double")
        feature_ids, weight_sums = (
            shard_weights.groupBy("feature").sum("weight").toArrow().columns
        )

        model = TextModel(features, np.zeros(features.width + 1, np.float32))
        model.weights[feature_ids.to_numpy()] = weight_sums.to_numpy() / max(
            num_rows, 1
        )
        holdout = sample.filter(is_calibration)
        margins, true_labels = (
            holdout.select(model.log_odds(holdout), "label").toArrow().columns
        )
    slope, intercept = fit_platt_scaling(margins.to_numpy(), true_labels.to_numpy())
    return replace(model, slope=slope, intercept=intercept)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, training: Training
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, broadcasting ids to avoid a corpus shuffle."""
    label = F.col("label")
    mean_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    valid_labels = mean_labels.filter(label.isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    hashed_ids = valid_labels.withColumn(
        "draw", F.xxhash64(F.lit(training.seed), "doc_id")
    )
    sampled_ids = checkpoint(
        hashed_ids.orderBy("draw").limit(training.max_rows), "labelled-ids"
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    text = F.coalesce(F.make_valid_utf8(F.min("text")), F.lit(""))
    return texts.groupBy("draw", "label").agg(text.alias("text"))


def dual_coordinate_descent(
    rows: SparseRows,
    signs: np.ndarray,
    num_features: int,
    solve_dual: Callable[[float, float, float], float],
) -> np.ndarray:
    """Minimise an L2-regularised loss by optimising one row's dual variable at a time.

    ``solve_dual(dual, margin, curvature)`` solves that subproblem for the loss. The weights always
    equal the sum of ``dual * sign * row``, and the bias is the weight of a constant last feature.
    """
    weights = np.zeros(num_features + 1)
    duals = [0.0] * len(rows)
    curvatures = [1 + float(np.square(values).sum()) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(rows)).tolist():
            feature_ids, values = rows[row]
            row_weights = weights.take(feature_ids)
            margin = float(signs[row] * ((row_weights * values).sum() + weights[-1]))
            if step := solve_dual(duals[row], margin, curvatures[row]) - duals[row]:
                duals[row] += step
                weights.put(feature_ids, row_weights + step * signs[row] * values)
                weights[-1] += step * signs[row]
                max_update = max(max_update, abs(step) * curvatures[row])
        if max_update < _TOLERANCE:
            break
    return weights


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map the margins of held-out rows to log-odds.

    Weak L2 regularisation towards the identity keeps both finite when the classes are perfectly
    separable, or when there are few rows or only one class.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    identity = [1.0, 0.0]
    reg_param = 0.05

    def compute_loss(params: np.ndarray) -> float:
        logits = design @ params
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + reg_param / 2 * np.sum((params - identity) ** 2)

    params = np.array(identity)
    for _ in range(100):
        probabilities = (1 + np.tanh(design @ params / 2)) / 2
        gradient = design.T @ (probabilities - labels) + reg_param * (params - identity)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(params - step) > compute_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return round(float(params[0]), 6), round(float(params[1]), 6)
