"""Validate and ingest the CSV files delivered by offices."""

from pyspark.sql import DataFrame, SparkSession

from renewcast.jobs import ingest
from renewcast.jobs.prepare import store_feature_table
from renewcast.queries.common import reporting, scratch_outputs
from renewcast.sources.export_files import check_headers
from renewcast.sources.storage import create_scratch_folder
from renewcast.sources.tables import read_table


def _create_ingest_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "ingest")
    return f"{scratch_dir}/table", f"{scratch_dir}/quarantine"


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each file's header, and flag duplicate files."""
    return check_headers(read_table(spark, data_dir, "export_files"))


def deal_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deal files into one table, keeping values as strings."""
    files = read_table(spark, data_dir, "export_files")
    return ingest.load_deal_files(files, *_create_ingest_paths(spark))


def opportunity_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all opportunity files into one typed table."""
    files = read_table(spark, data_dir, "export_files")
    return ingest.load_opportunity_files(files, *_create_ingest_paths(spark))


def activity_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all usage files and union them by column name."""
    files = read_table(spark, data_dir, "export_files")
    return ingest.load_activity_files(files, *_create_ingest_paths(spark))


def feature_table_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table directly from the export files."""
    outputs = scratch_outputs(spark)
    files = read_table(spark, data_dir, "export_files")
    exports = ingest.exports_from_files(files, outputs.quarantine)
    return store_feature_table(exports, outputs, reporting(spark))
