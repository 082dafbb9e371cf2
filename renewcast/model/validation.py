"""Out-of-sample model evaluation: holdout validation and temporal backtesting."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import FEATURES, PERIOD_KEY
from renewcast.functions.dates import start_of_day
from renewcast.model.logistic import Subset, examples, fit_model
from renewcast.model.metrics import area_under_curve
from renewcast.operators.columns import select_features_and_label, union_by_name
from renewcast.operators.scaling import FeatureRanges
from renewcast.operators.splitting import TEST, TRAIN, train_test_split
from renewcast.operators.undersampling import centroid_undersample
from renewcast.plans.periods import get_labelled_periods
from renewcast.session import run_concurrently
from renewcast.settings import Penalty, ReportingConfig
from renewcast.sources.storage import materialize, create_local_dataframe

_BACKTEST_SCHEMA = (
    "test_year int, train_rows bigint, test_rows bigint, objective double, "
    "renewal_rate double, predicted_rate double, brier_score double"
)


def evaluate_holdout(
    features: DataFrame,
    test_fraction: float = 0.3,
    penalty: Penalty = Penalty(),
    seed: int = 0,
) -> DataFrame:
    """Split the unscaled feature table before any resampling, then fit the scaler, undersample
    and train on the training set only. Returns every labelled period with its ``split``, its
    prediction and its log-odds as ``score``."""
    labelled = select_features_and_label(
        get_labelled_periods(features), "label", FEATURES, PERIOD_KEY
    )
    split = materialize(
        train_test_split(labelled, PERIOD_KEY, test_fraction, seed), "split"
    )
    is_train = F.col("split") == TRAIN
    scaled = FeatureRanges.fit(split.filter(is_train), FEATURES).scale(split)
    balanced = centroid_undersample(scaled.filter(is_train), FEATURES, seed=seed)
    model = fit_model(balanced, FEATURES, penalty)
    scored = model.predict(scaled).withColumn("score", model.score())
    return scored.select(
        *PERIOD_KEY, "label", "split", "renew_likelihood", "prediction", "score"
    )


def compare_feature_sets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Train a model on each named feature table and return its holdout ``accuracy`` and ``auc``.

    Tables with the same periods get the same train/test split, so only their features differ.
    Each table is read twice and should be materialized.
    """

    def evaluate(name: str) -> DataFrame:
        return evaluate_holdout(tables[name]).withColumn("feature_set", F.lit(name))

    spark = next(iter(tables.values())).sparkSession
    evaluated = run_concurrently(spark, *(partial(evaluate, name) for name in tables))
    test_df = union_by_name(evaluated).filter(F.col("split") == TEST)
    is_correct = (F.col("prediction") == F.col("label")).cast("int")
    accuracy_df = test_df.groupBy("feature_set").agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
    return accuracy_df.join(area_under_curve(test_df, ["feature_set"]), "feature_set")


def run_temporal_backtest(
    features: DataFrame,
    reporting: ReportingConfig,
    penalty: Penalty = Penalty(),
    min_per_label: int = 20,
) -> DataFrame:
    """Run an expanding-window backtest: for each year, scale and train on the periods that ended
    in earlier years, and test on those that ended in that year.

    A year is skipped unless it has at least ``min_per_label`` training periods of each class.
    All years share the same passes over the data.
    """
    ended_periods = get_labelled_periods(features).filter(
        F.col("end_ts") <= start_of_day(reporting.as_of)
    )
    folds = _build_backtest_training_sets(ended_periods, min_per_label)
    rows = []
    if folds:
        with examples(ended_periods, FEATURES, part=F.year("end_ts")) as dataset:
            fits = dataset.fit([(train_set, penalty) for _, _, train_set in folds])
            test_sets = [
                replace(train_set, parts=[year]) for year, _, train_set in folds
            ]
            results = dataset.assess(
                [(test_set, fit.model) for test_set, fit in zip(test_sets, fits)]
            )
        rows = [
            (
                year,
                n_train,
                r.n_rows,
                fit.objective,
                r.renewal_rate,
                r.predicted_rate,
                r.brier_score,
            )
            for (year, n_train, _), fit, r in zip(folds, fits, results)
        ]
    return create_local_dataframe(features.sparkSession, rows, _BACKTEST_SCHEMA)


def _build_backtest_training_sets(
    ended_periods: DataFrame, min_per_label: int
) -> list[tuple[int, int, Subset]]:
    """Return ``(test year, training row count, training subset)`` for each eligible year.

    Each subset covers the periods of all prior years, min-max scaled to [0, 1].
    """

    def aggregate_features(agg_func: str):
        return F.expr(
            f"array({', '.join(f'double({agg_func}({name}))' for name in FEATURES)})"
        )

    per_year = ended_periods.groupBy(F.year("end_ts").alias("year")).agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_renewed"),
        aggregate_features("min").alias("lows"),
        aggregate_features("max").alias("highs"),
    )
    yearly_stats = sorted(per_year.collect())
    folds = []
    for i, current in enumerate(yearly_stats[1:], start=1):
        prior = yearly_stats[:i]
        n_train = sum(row.n_rows for row in prior)
        n_renewed = sum(row.n_renewed for row in prior)
        if min(n_renewed, n_train - n_renewed) >= min_per_label:
            mins = np.min([row.lows for row in prior], axis=0)
            ranges = np.max([row.highs for row in prior], axis=0) - mins
            scale = np.divide(1, ranges, out=np.zeros_like(ranges), where=ranges > 0)
            folds.append(
                (current.year, n_train, Subset([r.year for r in prior], mins, scale))
            )
    return folds
