"""Input table schemas and readers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from renewcast.sources.layouts import ACTIVITY, DEALS, OPPORTUNITIES

SCHEMAS = {
    "deals": DEALS.schema,
    "opportunities": OPPORTUNITIES.schema,
    "activity": f"{ACTIVITY.schema}, source_file string, exported_at timestamp_ntz",
    "deal_updates": (
        f"update_id bigint, exported_at timestamp_ntz, is_deleted boolean, {DEALS.schema}"
    ),
    "export_files": (
        "file_id bigint, kind string, file_name string, delivered_at timestamp_ntz, content binary"
    ),
    "column_reference": "column_name string, title string, column_role string, ordinal int",
    "model_weights": "model_id bigint, feature string, weight double",
}


class Exports(NamedTuple):
    """The three raw exports, with all exported values still stored as strings."""

    deals: DataFrame
    opportunities: DataFrame
    activity: DataFrame


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_exports(spark: SparkSession, input_dir: str) -> Exports:
    """Read the three raw exports from the input directory."""
    return Exports(*(read_table(spark, input_dir, name) for name in Exports._fields))
