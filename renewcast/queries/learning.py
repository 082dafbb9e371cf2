"""Queries for feature analysis, data splitting, class balancing, training and validation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from renewcast.catalog import FEATURES, NUMERIC_COLUMNS, PERIOD_KEY
from renewcast.functions.likelihood import sigmoid
from renewcast.model import diagnostics, validation
from renewcast.model.assumptions import review_assumptions
from renewcast.model.linear import LinearModel
from renewcast.model.logistic import fit_model, fit_models, weight_table
from renewcast.model.tuning import best_candidate, cross_validate, tuning_table
from renewcast.operators import splitting, undersampling
from renewcast.operators.scaling import FeatureRanges
from renewcast.plans.datasets import (
    model_datasets,
    select_scoring_rows,
    select_training_rows,
)
from renewcast.plans.features import build_full_and_early_features
from renewcast.plans.periods import get_labelled_periods
from renewcast.queries.common import (
    load_datasets,
    features_of,
    load_periods,
    reporting,
    scratch_outputs,
)
from renewcast.settings import HyperparameterGrid, Penalty
from renewcast.sources.storage import write_table
from renewcast.sources.tables import read_exports


def _load_labelled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_periods(load_periods(spark, data_dir)).select(
        *PERIOD_KEY, "label"
    )


def _fit_weights(spark: SparkSession, data_dir: str, *penalties: Penalty) -> DataFrame:
    fits = fit_models(
        select_training_rows(load_datasets(spark, data_dir)), FEATURES, penalties
    )
    return weight_table(spark, fits)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column across renewed, churned and open periods."""
    return diagnostics.feature_profile(features_of(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric columns and the label."""
    labelled_df = get_labelled_periods(features_of(spark, data_dir))
    return diagnostics.correlation_pairs(labelled_df, [*NUMERIC_COLUMNS, "label"])


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the collinearity of each numeric column with the others."""
    labelled_df = get_labelled_periods(features_of(spark, data_dir))
    return diagnostics.collinearity(labelled_df, NUMERIC_COLUMNS)


def regression_assumption_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric columns to exclude from the regression on this data, and why."""
    return review_assumptions(get_labelled_periods(features_of(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a 70/30 train/test split of the labelled periods."""
    split_df = splitting.train_test_split(
        _load_labelled_periods(spark, data_dir), PERIOD_KEY, 0.3
    )
    return write_table(split_df, scratch_outputs(spark).split, partition_by=["split"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled periods to five folds, stratified by label."""
    return splitting.stratified_folds(
        _load_labelled_periods(spark, data_dir), PERIOD_KEY, "label"
    )


def centroid_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the training set by replacing the majority class with cluster centroids."""
    train_df = select_training_rows(load_datasets(spark, data_dir))
    balanced_df = undersampling.centroid_undersample(train_df, FEATURES)
    return balanced_df.selectExpr(
        *PERIOD_KEY, "label", "synthetic", "members", *FEATURES
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the L2-regularized renewal model and return its weights."""
    weights = _fit_weights(spark, data_dir, Penalty())
    return weights.select("feature", "weight", "objective", "n_rows")


def logistic_fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights with an elastic net penalty (L1 ratio 0.5), which suits correlated features."""
    weights = _fit_weights(spark, data_dir, Penalty(l1_ratio=0.5))
    return weights.select("feature", "weight", "objective", "n_rows")


def logistic_path_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L1 regularization path over the grid to show which features are selected."""
    weights = _fit_weights(
        spark, data_dir, *HyperparameterGrid(l1_ratios=(1.0,)).candidates
    )
    return weights.selectExpr(
        "fit_no AS c_no", "feature", "c", "weight", "objective", "n_selected"
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated accuracy per penalty and strength, saving the refitted best model."""
    features = features_of(spark, data_dir)
    ranges = FeatureRanges.fit(features, FEATURES)
    train_df = select_training_rows(model_datasets(features, ranges))
    if candidates := cross_validate(train_df, PERIOD_KEY, FEATURES):
        best_model = replace(best_candidate(candidates).model, ranges=ranges)
        best_model.save(spark, scratch_outputs(spark).model)
    return tuning_table(spark, candidates)


def split_first_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a model scaled, balanced and fitted on the training split only."""
    return validation.evaluate_holdout(features_of(spark, data_dir)).drop("score")


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model performance with and without the last 90 days of each period."""
    full, early = build_full_and_early_features(
        read_exports(spark, data_dir), reporting(spark)
    )
    return validation.compare_feature_sets(
        {"whole period": full, "early warning": early}
    )


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each year's outcomes, training on earlier years."""
    return validation.run_temporal_backtest(
        features_of(spark, data_dir), reporting(spark)
    )


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score open periods with a new model, then again from unscaled rows after reloading it."""
    features = features_of(spark, data_dir)
    ranges = FeatureRanges.fit(features, FEATURES)
    datasets = model_datasets(features, ranges)
    model = replace(fit_model(select_training_rows(datasets), FEATURES), ranges=ranges)
    original_scores = select_scoring_rows(datasets).select(
        *PERIOD_KEY, "status", sigmoid(model.score()).alias("likelihood_before")
    )

    path = scratch_outputs(spark).model
    model.save(spark, path)
    reloaded_model = LinearModel.load(spark, path)
    reloaded_scores = reloaded_model.ranges.scale(features).select(
        *PERIOD_KEY, sigmoid(reloaded_model.score()).alias("likelihood_after")
    )
    return original_scores.join(reloaded_scores, list(PERIOD_KEY))
