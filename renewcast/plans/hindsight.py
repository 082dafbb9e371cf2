"""Backtesting: filter exports to a point in time and compare predictions with actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import CHURN_LABEL, CHURN_VERDICT, PERIOD_KEY
from renewcast.functions.cells import parse_date
from renewcast.functions.dates import start_of_day
from renewcast.functions.membership import outcome_label
from renewcast.plans.deals import filter_deals_as_of
from renewcast.sources.tables import Exports


def filter_exports_as_of(exports: Exports, as_of: date) -> Exports:
    """Return the raw rows available at or before the start of day on ``as_of``.

    Opportunities closed after the cutoff were still open and are excluded; those without a parseable
    disposition date are kept. Usage is filtered by export time because rows can arrive months late.
    """
    deals, opportunities, activity = exports
    cutoff = start_of_day(as_of)
    created_by_cutoff = parse_date(F.col("created")) <= cutoff
    closed_after_cutoff = (parse_date(F.col("disposition_date")) > cutoff).eqNullSafe(
        True
    )
    return Exports(
        filter_deals_as_of(deals, cutoff),
        opportunities.filter(created_by_cutoff & ~closed_after_cutoff),
        activity.filter(F.col("exported_at") <= cutoff),
    )


def add_actual_outcomes(report: DataFrame, later_periods: DataFrame) -> DataFrame:
    """Add the actual status (``later_status``) and prediction correctness (``came_true``) to a churn
    report. Both are null if the period no longer exists; ``came_true`` is also null while it is open.
    """
    actuals = later_periods.select(*PERIOD_KEY, F.col("status").alias("later_status"))
    predicted_churn = F.col("prediction") == CHURN_VERDICT
    churned = outcome_label(F.col("later_status")) == CHURN_LABEL
    return report.join(actuals, list(PERIOD_KEY), "left").withColumn(
        "came_true", predicted_churn == churned
    )
