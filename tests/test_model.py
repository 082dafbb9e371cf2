"""Tests that validate fitted models against optimality conditions, MLlib and NumPy."""

import shutil
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewcast.catalog import EXCLUDED_COLUMNS, FEATURES, NUMERIC_COLUMNS
from renewcast.jobs.locations import OutputPaths
from renewcast.model import linear
from renewcast.model.linear import LinearModel
from renewcast.model.validation import evaluate_holdout
from renewcast.operators.scaling import FeatureRanges
from renewcast.queries import common, learning, scoring
from renewcast.settings import Penalty
from renewcast.sources.storage import create_local_dataframe
from renewcast.sources.tables import Exports, table_path
from tests.awkward_tables import write_rows
from tests.support import assert_same_rows, assert_same_table, data_dir, run_sql

FEATURE_NAMES = ["x", "y", "copy_of_x", "zero", "constant", "tiny", "only_renewed"]
KEY = ["account_id", "period_no"]


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def add_intercept_column(features):
    return np.column_stack([np.ones(len(features)), features])


def fit_l2_reference(features, labels, c=1.0):
    """Fit L2-regularised logistic regression locally with Newton's method and return the weights."""
    design = add_intercept_column(features)
    weights = np.zeros(features.shape[1] + 1)
    ridge = np.diag(np.arange(len(weights)) > 0)
    for _ in range(40):
        probabilities = sigmoid(design @ weights)
        hessian = c * (design.T * probabilities * (1 - probabilities)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, c * design.T @ (probabilities - labels) + ridge @ weights
        )
    return weights


def objective(features, labels, weights, penalty):
    logits = add_intercept_column(features) @ weights
    l1_ratio = penalty.l1_ratio
    coefs = weights[1:]
    loss = (np.logaddexp(0, logits) - labels * logits).sum()
    return (
        penalty.c * loss
        + l1_ratio * np.abs(coefs).sum()
        + (1 - l1_ratio) / 2 * coefs @ coefs
    )


def assert_optimal(features, labels, weights, penalty, reported_objective):
    """Assert that the weights meet the subgradient optimality conditions and the objective matches."""
    design = add_intercept_column(features)
    l1_ratio = penalty.l1_ratio
    is_penalised = np.arange(len(weights)) > 0
    gradient = penalty.c * design.T @ (sigmoid(design @ weights) - labels)
    gradient += is_penalised * ((1 - l1_ratio) * weights + l1_ratio * np.sign(weights))
    subgradient_bound = l1_ratio * (is_penalised & (weights == 0))
    assert (np.abs(gradient) - subgradient_bound).max() < 1e-3 * penalty.c
    assert reported_objective == pytest.approx(
        objective(features, labels, weights, penalty), rel=1e-10
    )


@pytest.fixture(scope="module")
def sample():
    """Return features and labels, with duplicate, constant, tiny and quasi-separating columns."""
    rng = np.random.default_rng(6)
    x, y, noise = rng.random((3, 600))
    labels = (rng.random(600) < sigmoid(4 * x - 2 * y + noise)).astype(int)
    only_renewed = labels * (rng.random(600) < 0.02)
    return (
        np.column_stack([x, y, x, 0 * x, 1 + 0 * x, noise / 1000, only_renewed]),
        labels,
    )


@pytest.fixture
def rows(spark, sample):
    records = [
        (row_id, int(label), *features)
        for row_id, (features, label) in enumerate(zip(*sample))
    ]
    return create_local_dataframe(
        spark,
        records,
        "id int, label int, " + ", ".join(f"{name} double" for name in FEATURE_NAMES),
    )


@pytest.fixture(scope="module")
def training(tables):
    datasets = run_sql("model_datasets", tables).to_pandas().dropna(subset="label")
    return datasets[list(FEATURES)].to_numpy(), datasets.label.to_numpy()


def load_labelled_features(folder):
    features = run_sql("labelled_features", folder).to_pandas()
    return features.dropna(subset="label")


def test_saved_model_round_trips_and_overwrites_previous_model(spark, tmp_path):
    LinearModel(9.0, {"a": 9.0, "b": 9.0}).save(spark, str(tmp_path), model_id=5)
    model = LinearModel(
        0.1,
        {"a": -1e-300, "b": 0.0},
        FeatureRanges({"a": (-1.0, 2.0), "b": (3.0, 3.0)}),
    )
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path), ["a", "b"]) == model


@pytest.mark.parametrize(
    ("query", "penalty"),
    [
        (learning.logistic_fit, Penalty()),
        (learning.logistic_fit_elastic_net, Penalty(1, 0.5)),
    ],
)
def test_fit_queries_return_optimal_weights(spark, tables, training, query, penalty):
    result = query(spark, tables).toPandas().set_index("feature")
    assert len(result) == 39 and set(result.n_rows) == {len(training[1])}
    weights = result.weight[["intercept", *FEATURES]].to_numpy()
    assert_optimal(*training, weights, penalty, result.objective.iloc[0])


def test_l1_path_is_optimal_at_each_regularisation_strength(spark, tables, training):
    fits = (
        learning.logistic_path_l1(spark, tables)
        .toPandas()
        .set_index("feature")
        .groupby(["c_no", "c"])
    )
    assert list(fits.groups) == [(1, 0.1), (2, 1), (3, 10), (4, 100), (5, 1000)]
    for (_, c), fit in fits:
        weights = fit.weight[["intercept", *FEATURES]].to_numpy()
        assert_optimal(*training, weights, Penalty(c, 1), fit.objective.iloc[0])
        assert set(fit.n_selected) == {np.count_nonzero(weights[1:])}


def test_grid_search_selects_first_candidate_with_best_accuracy(spark, tables):
    result = (
        learning.grid_search_cv(spark, tables).toPandas().sort_values("candidate_no")
    )
    assert list(result.penalty) == ["l1", "l2"] * 5
    assert list(result.mean_accuracy) == pytest.approx(
        [np.mean(f) for f in result.fold_accuracies]
    )
    assert list(result.index[result.is_best]) == [result.mean_accuracy.idxmax()]


def test_saved_model_predictions_on_unscaled_rows_match_reference(
    spark, tables, training
):
    open_periods = (
        run_sql("model_datasets", tables).to_pandas().query("dataset == 'scoring'")
    )
    result = (
        learning.model_store(spark, tables)
        .toPandas()
        .merge(open_periods, on=KEY, how="outer")
    )
    expected = sigmoid(
        add_intercept_column(result[list(FEATURES)]) @ fit_l2_reference(*training)
    )
    assert list(result.likelihood_before) == pytest.approx(expected, abs=1e-6)
    assert list(result.likelihood_after) == pytest.approx(
        list(result.likelihood_before), abs=1e-12
    )


def test_backtest_matches_independent_fit_per_year(spark, tables):
    ended_periods = load_labelled_features(tables).query("end_ts <= '2023-06-15'")
    features = ended_periods[list(FEATURES)].to_numpy()
    labels = ended_periods.label.to_numpy()
    years = ended_periods.end_ts.dt.year.to_numpy()
    expected = []
    for year in np.unique(years).tolist():
        is_train, is_test = years < year, years == year
        if min(labels[is_train].sum(), (1 - labels[is_train]).sum()) >= 20:
            ranges = np.ptp(features[is_train], axis=0)
            scaled = (features - features[is_train].min(axis=0)) / np.where(
                ranges > 0, ranges, np.inf
            )
            weights = fit_l2_reference(scaled[is_train], labels[is_train])
            probabilities = sigmoid(add_intercept_column(scaled[is_test]) @ weights)
            train_objective = objective(
                scaled[is_train], labels[is_train], weights, Penalty()
            )
            metrics = (
                labels[is_test].mean(),
                probabilities.mean(),
                np.square(probabilities - labels[is_test]).mean(),
            )
            expected.append(
                (
                    year,
                    int(is_train.sum()),
                    int(is_test.sum()),
                    train_objective,
                    *metrics,
                )
            )
    assert expected
    assert_same_rows(
        learning.temporal_backtest(spark, tables), expected, tolerance=1e-9
    )


def test_holdout_meets_auc_threshold_without_leaking_into_training(spark):
    folder = data_dir("sf0.01")
    result = learning.split_first_evaluation(spark, folder)
    holdout = result.filter("split = 'test'").toPandas()
    assert len(holdout) == -(-3 * len(load_labelled_features(folder)) // 10)
    churned, renewed = (
        holdout.renew_likelihood[holdout.label == label].to_numpy() for label in (0, 1)
    )
    assert (renewed[:, None] > churned).mean() >= 0.65

    is_test = F.col("split") == "test"
    split_df = common.features_of(spark, folder).join(result.select(*KEY, "split"), KEY)
    perturbed_df = split_df.withColumn(
        "responses", F.when(is_test, 1e9).otherwise(F.col("responses"))
    )
    perturbed_result = evaluate_holdout(perturbed_df.drop("split")).select(
        *result.columns
    )
    assert_same_rows(perturbed_result.filter(~is_test), result.filter(~is_test))


def test_leakage_check_evaluates_both_feature_sets_on_same_periods(spark, tables):
    early_metrics, full_metrics = sorted(
        learning.feature_leakage_check(spark, tables).collect()
    )
    full_df = spark.createDataFrame(run_sql("feature_table", tables))
    early_df = spark.createDataFrame(run_sql("early_warning_features", tables))
    for metrics, df in (
        (full_metrics, full_df),
        (early_metrics, early_df.join(full_df, KEY, "left_semi")),
    ):
        holdout = evaluate_holdout(df).filter("split = 'test'").toPandas()
        churned, renewed = (
            holdout.score[holdout.label == label].to_numpy().round(9)
            for label in (0, 1)
        )
        assert metrics.test_rows == len(holdout) == full_metrics.test_rows
        assert metrics.accuracy == pytest.approx(
            (holdout.prediction == holdout.label).mean()
        )
        assert metrics.auc == pytest.approx(
            (np.sign(renewed[:, None] - churned).mean() + 1) / 2
        )
    assert early_metrics.auc < full_metrics.auc


def test_grid_search_saves_best_model_with_scaling_ranges(
    spark, tables, tmp_path, monkeypatch
):
    outputs = OutputPaths.under(str(tmp_path))
    monkeypatch.setattr(learning, "scratch_outputs", lambda _: outputs)
    learning.grid_search_cv(spark, tables)
    expected = FeatureRanges.fit(common.features_of(spark, tables), FEATURES)
    assert LinearModel.load(spark, outputs.model).ranges == expected


@pytest.mark.parametrize(
    "name", ["predict_probability", "confusion_matrix", "model_quality"]
)
def test_scoring_handles_weights_above_broadcast_threshold(
    spark, tables, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(linear, "_BROADCAST_WEIGHTS", 1000)
    for table in Exports._fields:
        shutil.copy(table_path(tables, table), tmp_path)
    weights = [
        {
            "model_id": model_id,
            "feature": feature,
            "weight": np.sin(model_id + len(feature)),
        }
        for model_id in range(1001)
        for feature in ("intercept", "responses", FEATURES[model_id % 30])
    ]
    write_rows(tmp_path / "model_weights.parquet", "model_weights", weights)
    result = getattr(scoring, name)(spark, str(tmp_path)).toArrow()
    assert len(result["model_id"].unique()) == 1001
    assert_same_table(result, run_sql(name, str(tmp_path)))


def test_correlations_match_pandas(spark, awkward):
    features = load_labelled_features(awkward)
    matrix = features[[*NUMERIC_COLUMNS, "label"]].corr().replace({np.nan: None})
    expected = [
        (a, b, matrix[a][b], len(features)) for a, b in combinations(sorted(matrix), 2)
    ]
    assert_same_rows(learning.feature_correlations(spark, awkward), expected)


@pytest.mark.parametrize("folder", ["tables", "awkward"])
def test_collinearity_matches_numpy_least_squares(spark, request, folder):
    folder = request.getfixturevalue(folder)
    features = load_labelled_features(folder)[list(NUMERIC_COLUMNS)].astype(float)
    expected = []
    for name, target in features.items():
        predictors = add_intercept_column(features.drop(columns=name))
        residuals = target - predictors @ np.linalg.lstsq(predictors, target)[0]
        r_squared = 1 - residuals.var() / target.var() if target.nunique() > 1 else None
        vif = (
            1 / (1 - r_squared)
            if r_squared is not None and r_squared <= 0.9999
            else None
        )
        expected.append((name, r_squared, vif, name in EXCLUDED_COLUMNS))
    assert_same_rows(
        learning.feature_collinearity(spark, folder), expected, tolerance=1e-7
    )


def test_features_retained_by_assumption_review_are_not_collinear(spark, tables):
    retained = (
        learning.regression_assumption_review(spark, tables)
        .filter("NOT exclude")
        .toPandas()
    )
    vifs = np.linalg.inv(
        load_labelled_features(tables)[retained.feature].corr()
    ).diagonal()
    assert list(retained.inflation_after) == pytest.approx(vifs)
    assert vifs.max() <= 10 and "oppty_count" not in set(retained.feature)
