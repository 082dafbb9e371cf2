"""Data quality queries: export profiling, rejected rows and events not matched to any period."""

from pyspark.sql import DataFrame, SparkSession

from renewcast.plans import audits, coverage
from renewcast.plans.deals import get_rejected_deals
from renewcast.queries.common import (
    load_clean_deals,
    load_clean_opportunities,
    load_periods,
    reporting,
)
from renewcast.sources.layouts import DEALS
from renewcast.sources.storage import create_scratch_path, write_table
from renewcast.sources.tables import read_exports, read_table


def deal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the deals rejected during cleaning and return them with the rejection reason."""
    rejects = get_rejected_deals(read_table(spark, data_dir, "deals"))
    quarantined = write_table(rejects, create_scratch_path(spark, "rejects"))
    return quarantined.select(*DEALS.columns_through("area_1"), "reason")


def row_missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing-value patterns in the exports and check them against the missing-ratio threshold."""
    return audits.profile_missing_patterns(read_exports(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats in each date column, with their counts and date ranges."""
    return audits.profile_date_formats(read_exports(spark, data_dir))


def parse_term_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each membership term format is parsed."""
    return audits.profile_term_formats(read_table(spark, data_dir, "deals"))


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how usage values parse as numbers and where stripping punctuation would change the result."""
    return audits.profile_number_formats(read_table(spark, data_dir, "activity"))


def value_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and rank of each value in the exports' categorical columns."""
    return audits.profile_categories(read_exports(spark, data_dir))


def column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed categories with those expected by the column reference table."""
    column_reference = read_table(spark, data_dir, "column_reference")
    periods = load_periods(spark, data_dir)
    opportunities = load_clean_opportunities(spark, data_dir)
    return audits.detect_category_drift(periods, opportunities, column_reference)


def same_day_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with multiple deals starting on the same day, whose empty periods count as renewals."""
    return audits.find_same_day_deals(load_clean_deals(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts that dominate an export and inflate the feature scaling ranges."""
    return audits.find_heavy_hitter_accounts(read_exports(spark, data_dir))


def interval_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join periods to the closed opportunities within them, keeping unmatched periods."""
    opportunities = read_table(spark, data_dir, "opportunities")
    return coverage.join_opportunities_to_periods(
        load_periods(spark, data_dir), opportunities
    )


def period_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts used in each period's sales features, one row per creation time."""
    opportunities = read_table(spark, data_dir, "opportunities")
    return coverage.join_sales_counts_to_periods(
        load_periods(spark, data_dir), opportunities
    )


def interval_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used in each period's usage features, with their login and source file."""
    activity = read_table(spark, data_dir, "activity")
    return coverage.join_activity_to_periods(load_periods(spark, data_dir), activity)


def interval_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's opportunities and usage rows before, during and after each of its periods."""
    _, opportunities, activity = read_exports(spark, data_dir)
    return coverage.count_events_relative_to_periods(
        load_periods(spark, data_dir), opportunities, activity
    )


def periods_left_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods excluded from the model because their account has no usable opportunity."""
    deals, opportunities, _ = read_exports(spark, data_dir)
    return coverage.find_unscored_periods(deals, opportunities, reporting(spark))


def activity_outside_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched usage: rows from unknown accounts or outside any membership period."""
    activity = read_table(spark, data_dir, "activity")
    return coverage.find_unmatched_activity(load_periods(spark, data_dir), activity)
