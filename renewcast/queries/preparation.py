"""Data preparation queries that transform raw exports into model datasets."""

from pyspark.sql import DataFrame, SparkSession

from renewcast.jobs.history import write_deal_history
from renewcast.jobs.prepare import screen_activity, store_feature_table, store_ranges
from renewcast.operators import encoding, quantiles
from renewcast.plans import datasets, features, opportunities
from renewcast.plans.activity import typed_activity
from renewcast.queries.common import (
    load_clean_deals,
    features_of,
    load_clean_opportunities,
    load_periods,
    reporting,
    scratch_outputs,
)
from renewcast.settings import ActivityRules, FeatureRules
from renewcast.sources.storage import create_scratch_path, write_table
from renewcast.sources.tables import read_exports, read_table


def clean_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop footer, waitlisted and incomplete rows, and parse each deal's term and start."""
    return load_clean_deals(spark, data_dir)


def sort_within_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deals sorted within each account, including the gap or overlap with the next deal."""
    return write_deal_history(
        read_table(spark, data_dir, "deals"), create_scratch_path(spark, "history")
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned deal to one of four equal-frequency bins by term."""
    terms = load_clean_deals(spark, data_dir).select(
        "deal_id", "account_id", "term_months"
    )
    return quantiles.assign_quantile_bins(terms, "term_months", bins=4)


def prepare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's membership periods, labelled renewed, churned, expired or active."""
    return load_periods(spark, data_dir)


def prepare_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed opportunities with parsed dates and their funnel drop-off stage."""
    return load_clean_opportunities(spark, data_dir)


def funnel_dropoff_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a funnel stage to each open or closed opportunity, or flag it for review."""
    funnel_df = opportunities.assign_funnel_stages(
        read_table(spark, data_dir, "opportunities")
    )
    return funnel_df.drop("created")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the lead source and stage of closed opportunities using saved vocabularies."""
    prefixes = {"lead_source": "source", "dropoff_stage": "stage"}
    closed_df = load_clean_opportunities(spark, data_dir).select(
        "opportunity_id", "account_id", *prefixes
    )
    fitted_vocabularies = encoding.fit_vocabularies(closed_df, list(prefixes))
    vocabularies = write_table(
        fitted_vocabularies, create_scratch_path(spark, "vocabularies")
    )
    return encoding.one_hot_encode(closed_df, vocabularies, prefixes)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed opportunities by account and creation time, pivoted on lead source and stage."""
    valid_df = opportunities.get_usable_opportunities(
        read_table(spark, data_dir, "opportunities")
    )
    return opportunities.count_by_category(valid_df)


def prepare_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed usage rows, quarantining those with an unparseable date or number."""
    activity = read_table(spark, data_dir, "activity")
    screen_activity(activity, scratch_outputs(spark).quarantine)
    return typed_activity(activity)


def period_opportunity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the opportunities in each period by lead source and funnel stage."""
    deals, raw_opportunities, _ = read_exports(spark, data_dir)
    return features.build_sales_features(deals, raw_opportunities, reporting(spark))


def period_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage totals and averages per account and period."""
    activity = read_table(spark, data_dir, "activity")
    return features.build_usage_features(load_periods(spark, data_dir), activity)


def period_activity_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build usage features with signs and decimal points stripped, for models trained that way."""
    activity = read_table(spark, data_dir, "activity")
    rules = FeatureRules(activity=ActivityRules(strip_punctuation=True))
    return features.build_usage_features(load_periods(spark, data_dir), activity, rules)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the unscaled term, sales and usage features for each period."""
    exports = read_exports(spark, data_dir)
    return store_feature_table(exports, scratch_outputs(spark), reporting(spark))


def early_warning_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with a cutoff 90 days before each period ends to prevent target leakage."""
    return features.early_warning_features(
        read_exports(spark, data_dir), reporting(spark)
    )


def model_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features using saved ranges and assign each period to the training or scoring set."""
    unscaled = features_of(spark, data_dir)
    return datasets.model_datasets(
        unscaled, store_ranges(unscaled, scratch_outputs(spark).ranges)
    )
