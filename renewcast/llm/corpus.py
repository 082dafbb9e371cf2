"""Corpus table schemas and helpers for passing document columns through operators unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, version: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def document_key() -> Column:
    """Build a key that identifies a document even when its id is null or reused.

    Only duplicate rows share a key. Keys sort by id with nulls last and are null-safe in joins.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ).alias("key")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return F.col("text").cast("binary").alias("text")


def pack_row(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return docs_df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_row(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_row` and add ``results``, overwriting by name."""
    original_cols = {
        name.lower(): F.col("row").getField(name).alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    result_cols = {name: value.alias(name) for name, value in results.items()}
    return packed_df.select(*(original_cols | result_cols).values())
