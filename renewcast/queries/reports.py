"""Business reports on the sales funnel, renewals, membership and usage."""

from pyspark.sql import DataFrame, SparkSession

from renewcast.jobs.history import backfill_statuses
from renewcast.plans import funnel, membership, renewals, usage
from renewcast.queries.common import (
    load_clean_deals,
    load_clean_opportunities,
    load_periods,
    reporting,
)
from renewcast.sources.storage import create_scratch_path
from renewcast.sources.tables import read_table


def funnel_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel progression and wins for closed opportunities by quarter and lead source."""
    return funnel.compute_funnel_by_quarter(load_clean_opportunities(spark, data_dir))


def funnel_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive milestones for won and lost opportunities."""
    return funnel.compute_step_durations(load_clean_opportunities(spark, data_dir))


def renewal_rate_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renewals and churn by term band and period end quarter."""
    return renewals.compute_rate_by_term(load_periods(spark, data_dir))


def renewal_rate_by_practice_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal rates by practice area for single-area and multi-area firms."""
    deals = read_table(spark, data_dir, "deals")
    return renewals.compute_rate_by_practice_area(load_periods(spark, data_dir), deals)


def renewal_rate_by_lead_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal rates by the lead source of the last opportunity won before each period."""
    opportunities = read_table(spark, data_dir, "opportunities")
    return renewals.compute_rate_by_lead_source(
        load_periods(spark, data_dir), opportunities
    )


def membership_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between deal types, separating upgrades and downgrades from renewals."""
    return renewals.count_deal_transitions(read_table(spark, data_dir, "deals"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each quarterly signup cohort under contract at each anniversary."""
    return membership.compute_cohort_retention(
        load_clean_deals(spark, data_dir), reporting(spark)
    )


def monthly_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts under contract each month, and those that joined, returned or left."""
    return membership.compute_monthly_membership(
        load_clean_deals(spark, data_dir), reporting(spark)
    )


def status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots of each account's status at the start of every past quarter."""
    deals = read_table(spark, data_dir, "deals")
    return backfill_statuses(
        deals, reporting(spark), create_scratch_path(spark, "statuses")
    )


def usage_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage trends over the final year of renewed and churned periods."""
    activity = read_table(spark, data_dir, "activity")
    return usage.usage_before_expiry(load_periods(spark, data_dir), activity)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quartiles and upper quantiles per usage measure, for binning and outliers."""
    return usage.compute_yearly_quantiles(read_table(spark, data_dir, "activity"))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and login counts per month, per year and overall."""
    return usage.estimate_active_accounts(read_table(spark, data_dir, "activity"))
