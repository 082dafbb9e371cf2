"""Convert linear scores (log-odds of renewal) to probabilities and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast import catalog


def sigmoid(score: Column) -> Column:
    """Return the renewal probability. Negate the score to get the churn probability."""
    return 1 / (1 + F.exp(-score))


def log_sigmoid(score: Column) -> Column:
    """Return the log of :func:`sigmoid`, finite even when the probability underflows to 0."""
    return F.least(score, F.lit(0.0)) - F.log1p(F.exp(-F.abs(score)))


def predicted_label(score: Column) -> Column:
    """Return 1 if renewal is more likely than churn, otherwise 0."""
    return (score > 0).cast("int")


def describe_prediction(score: Column) -> Column:
    """Return the prediction's display text for the churn report."""
    return F.when(score > 0, catalog.RENEW_VERDICT).otherwise(catalog.CHURN_VERDICT)


def round_score(score: Column) -> Column:
    """Round a score to nine decimals so that floating-point noise does not affect rankings."""
    return F.round(score, 9)
