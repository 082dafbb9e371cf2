"""Build membership periods (the intervals between consecutive deals) and their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import NO_VALUE
from renewcast.functions.dates import start_of_day
from renewcast.functions.membership import (
    expiry_status,
    outcome_label,
    successor_status,
    term_band,
)
from renewcast.operators.intervals import Timeline
from renewcast.plans.deals import term_end_time, get_ordered_deals
from renewcast.settings import ReportingConfig

# Events joined to periods must have their timestamp in the "at" column.
TIMELINE = Timeline(
    key="account_id", start="start_ts", end="end_ts", time="at", number="period_no"
)


def build_membership_periods(
    deals: DataFrame, reporting: ReportingConfig, accounts: DataFrame | None = None
) -> DataFrame:
    """Build periods from the raw deals export using :func:`build_periods_from_ordered_deals`."""
    return build_periods_from_ordered_deals(
        get_ordered_deals(deals, accounts), reporting
    )


def build_periods_from_ordered_deals(
    ordered_deals: DataFrame, reporting: ReportingConfig
) -> DataFrame:
    """Build one period per dated deal, ending at the next deal's activation or, if there is none,
    at the end of its own term.

    Periods followed by a deal with no type are dropped because their outcome is unreliable; the
    remaining periods are not renumbered. A next deal with no date still counts as a renewal.
    """
    next_type = F.col("next_type")
    end = F.coalesce("next_activated", term_end_time())
    status = F.when(next_type.isNotNull(), successor_status(next_type)).otherwise(
        expiry_status(end, start_of_day(reporting.as_of), reporting.grace_months)
    )
    return ordered_deals.filter(
        F.col("activated").isNotNull() & ~next_type.eqNullSafe(NO_VALUE)
    ).select(
        "account_id",
        F.col("deal_no").alias("period_no"),
        "deal_id",
        F.col("activated").alias("start_ts"),
        end.alias("end_ts"),
        "term_months",
        term_band(F.col("term_months")).alias("term_band"),
        status.alias("status"),
    )


def get_labelled_periods(periods: DataFrame) -> DataFrame:
    """Return renewed and churned periods with their outcome ``label``."""
    return periods.withColumn("label", outcome_label(F.col("status"))).dropna(
        subset="label"
    )


def account_status(periods: DataFrame) -> DataFrame:
    """Return the latest period and the period count for each account."""
    latest = F.max(F.struct("period_no", "deal_id", "start_ts", "end_ts", "status"))
    return (
        periods.groupBy("account_id")
        .agg(latest.alias("latest"), F.count("*").alias("n_periods"))
        .select("account_id", "latest.*", "n_periods")
    )
