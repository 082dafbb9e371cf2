"""Tests for train/test splits, stratified folds and class balancing."""

import numpy as np
import pytest

from renewcast.catalog import FEATURES
from renewcast.queries import learning
from renewcast.sources.storage import create_local_dataframe
from tests.support import assert_same_rows, to_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_slices")

FEATURE_NAMES = ["x", "y", "z"]


def test_split_and_fold_queries_cover_all_labelled_periods(spark, awkward):
    labels = {"Renewal": 1, "expired, with 3 months grace period": 0}
    periods = run_sql("prepare_periods", awkward).select(
        ["account_id", "period_no", "status"]
    )
    expected = [
        (*key, labels[status])
        for *key, status in to_sorted_rows(periods)
        if status in labels
    ]
    split_df = learning.train_test_split(spark, awkward)
    assert_same_rows(split_df.drop("split"), expected)
    assert split_df.filter("split = 'test'").count() == -(-3 * len(expected) // 10)
    assert_same_rows(learning.stratified_folds(spark, awkward).drop("fold"), expected)


def create_labelled_points(spark, points: np.ndarray, n_negatives: int):
    rows = [
        (i, int(i >= n_negatives), *point) for i, point in enumerate(points.tolist())
    ]
    return create_local_dataframe(
        spark, rows, "id int, label int, x double, y double, z double"
    )


def compute_inertia(points: np.ndarray, centroids: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its nearest centroid."""
    return sum(np.square(centroids - point).sum(axis=1).min() for point in points)


def assert_good_centres(balanced_pdf, feature_cols, points: np.ndarray, k: int):
    minority_pdf = balanced_pdf[~balanced_pdf.synthetic]
    centroids_pdf = balanced_pdf[balanced_pdf.synthetic]
    assert len(minority_pdf) == len(centroids_pdf) == k
    assert set(minority_pdf.members) == {1} and centroids_pdf.members.min() >= 1
    assert centroids_pdf.members.sum() == len(points)
    centroids = centroids_pdf[feature_cols].to_numpy()
    assert np.average(
        centroids, axis=0, weights=centroids_pdf.members
    ) == pytest.approx(points.mean(axis=0))
    rng = np.random.default_rng(0)
    baseline_inertias = [
        compute_inertia(points, rng.choice(points, k, replace=False)) for _ in range(5)
    ]
    assert compute_inertia(points, centroids) <= np.mean(baseline_inertias) + 1e-20


def test_centroid_undersampling_balances_training_set(spark, tables):
    datasets_pdf = run_sql("model_datasets", tables).to_pandas()
    churned_pdf, renewed_pdf = (
        datasets_pdf[datasets_pdf.label == label] for label in (0, 1)
    )
    balanced_pdf = learning.centroid_undersample(spark, tables).toPandas()
    assert_good_centres(
        balanced_pdf,
        list(FEATURES),
        renewed_pdf[list(FEATURES)].to_numpy(),
        len(churned_pdf),
    )
