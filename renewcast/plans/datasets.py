"""Build the training and scoring datasets from the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import NUMERIC_COLUMNS, PERIOD_COLUMNS, PERIOD_KEY
from renewcast.functions.membership import outcome_label
from renewcast.operators.columns import drop_columns, select_features_and_label
from renewcast.operators.scaling import FeatureRanges
from renewcast.operators.splitting import train_test_split
from renewcast.operators.undersampling import centroid_undersample

TRAINING, SCORING = "training", "scoring"

# Row key of a balanced dataset: real periods use PERIOD_KEY, synthetic centroids use centre_no.
SAMPLE_KEY = (*PERIOD_KEY, "centre_no")


def model_datasets(features: DataFrame, ranges: FeatureRanges) -> DataFrame:
    """Scale the features with fitted ranges and assign each period to a ``dataset``: ``training``
    (with a ``label``) if its outcome is known, otherwise ``scoring``."""
    label = outcome_label(F.col("status"))
    dataset = F.when(label.isNull(), SCORING).otherwise(TRAINING)
    excluded_cols = (name for name in NUMERIC_COLUMNS if name not in ranges.bounds)
    scaled = ranges.scale(drop_columns(features, *excluded_cols))
    assigned = scaled.withColumns({"dataset": dataset, "label": label})
    return assigned.selectExpr(*PERIOD_COLUMNS, "dataset", "label", *ranges.bounds)


def _get_feature_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in NUMERIC_COLUMNS]


def select_training_rows(datasets: DataFrame) -> DataFrame:
    """Select the key, label and features of periods with a known outcome."""
    training = datasets.filter(F.col("dataset") == TRAINING)
    return select_features_and_label(
        training, "label", _get_feature_columns(datasets), PERIOD_KEY
    )


def select_scoring_rows(datasets: DataFrame) -> DataFrame:
    """Select the key, dates, status and features of periods whose outcome is not yet known."""
    return datasets.filter(F.col("dataset") == SCORING).drop("dataset", "label")


def balance_and_split(
    training: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    """Balance the classes by undersampling, then split into ``train`` and ``test`` datasets.

    Balancing first leaks synthetic centroids into the test set, which inflates the metrics. For an
    unbiased estimate, see :func:`renewcast.model.validation.evaluate_holdout`.
    """
    balanced = centroid_undersample(training, _get_feature_columns(training), seed=seed)
    return train_test_split(balanced, SAMPLE_KEY, test_fraction, seed, into="dataset")
