"""Scoring and evaluation queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.functions.likelihood import predicted_label
from renewcast.model import metrics
from renewcast.model.linear import LinearModel, ModelTable
from renewcast.plans import scoring
from renewcast.plans.datasets import select_scoring_rows, select_training_rows
from renewcast.queries.common import load_datasets
from renewcast.sources.tables import read_table, table_path


def _load_all_models(spark: SparkSession, data_dir: str) -> ModelTable:
    return ModelTable.load(spark, table_path(data_dir, "model_weights"))


def _load_latest_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return LinearModel.load(spark, table_path(data_dir, "model_weights"))


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class, probabilities and log probabilities per saved model and open membership."""
    scoring_df = select_scoring_rows(load_datasets(spark, data_dir))
    return scoring.compare_predictions(scoring_df, _load_all_models(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix on the labelled periods."""
    models = _load_all_models(spark, data_dir)
    scored_df = models.score(select_training_rows(load_datasets(spark, data_dir)))
    predictions = scored_df.withColumn("prediction", predicted_label(F.col("score")))
    return metrics.confusion_matrix(predictions, models.rows)


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's accuracy, churn precision and recall, log loss and AUC."""
    models = _load_all_models(spark, data_dir)
    scored_df = models.score(select_training_rows(load_datasets(spark, data_dir)))
    return metrics.model_quality(scored_df, models.rows)


def churn_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn by score decile, using the latest model."""
    train_df = select_training_rows(load_datasets(spark, data_dir))
    return metrics.lift_deciles(
        train_df.withColumn("score", _load_latest_model(spark, data_dir).score())
    )


def at_risk_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 active memberships most likely to churn in each expiry month."""
    scoring_df = select_scoring_rows(load_datasets(spark, data_dir))
    activity = read_table(spark, data_dir, "activity")
    return scoring.call_list(scoring_df, _load_latest_model(spark, data_dir), activity)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features driving churn risk for each membership predicted to churn."""
    return scoring.churn_reasons(
        load_datasets(spark, data_dir), _load_latest_model(spark, data_dir)
    )


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many open memberships will churn per expiry month, using the latest model."""
    scoring_df = select_scoring_rows(load_datasets(spark, data_dir))
    return scoring.churn_forecast(
        scoring.churn_report(scoring_df, _load_latest_model(spark, data_dir))
    )
