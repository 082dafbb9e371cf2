"""Settings and intermediate tables shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from renewcast.catalog import FEATURES
from renewcast.jobs.locations import OutputPaths
from renewcast.operators.scaling import FeatureRanges
from renewcast.plans.datasets import model_datasets
from renewcast.plans.deals import clean_deals
from renewcast.plans.features import feature_table
from renewcast.plans.opportunities import clean_opportunities
from renewcast.plans.periods import build_membership_periods
from renewcast.settings import ReportingConfig
from renewcast.sources.storage import materialize, create_scratch_folder
from renewcast.sources.tables import read_exports, read_table

AS_OF_CONFIG_KEY = "spark.renewcast.asOf"
DEFAULT_AS_OF = "2023-06-15"


def reporting(spark: SparkSession) -> ReportingConfig:
    """Build the reporting config from ``spark.renewcast.asOf``, falling back to the default date."""
    return ReportingConfig(
        date.fromisoformat(spark.conf.get(AS_OF_CONFIG_KEY, DEFAULT_AS_OF))
    )


def scratch_outputs(spark: SparkSession) -> OutputPaths:
    """Return job output paths under a new scratch directory."""
    return OutputPaths.under(create_scratch_folder(spark, "outputs"))


def load_clean_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the deals table."""
    return clean_deals(read_table(spark, data_dir, "deals"))


def load_clean_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the opportunities table, keeping only closed opportunities."""
    return clean_opportunities(read_table(spark, data_dir, "opportunities"))


def load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build membership periods from the deals table."""
    return build_membership_periods(
        read_table(spark, data_dir, "deals"), reporting(spark)
    )


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unscaled feature table and materialize it for reuse."""
    return materialize(
        feature_table(read_exports(spark, data_dir), reporting(spark)), "features"
    )


def load_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled training and scoring datasets."""
    features = features_of(spark, data_dir)
    return model_datasets(features, FeatureRanges.fit(features, FEATURES))
