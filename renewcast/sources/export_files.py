"""Parse CSV files from a table of ``file_id``, ``kind``, ``file_name`` and ``content``."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.operators.joins import lookup_join
from renewcast.operators.skew import detect_hot_keys
from renewcast.sources import csv_text
from renewcast.sources.layouts import LAYOUTS, ExportLayout
from renewcast.sources.storage import materialize

CSV_PATTERN = "*.csv"

# File sizes are heavily skewed, so records are distributed across tasks in blocks of this size.
_RECORDS_PER_BLOCK = 2000


def _file_name_matches(pattern: str) -> Column:
    like_pattern = (
        re.sub(r"[%_\\]", r"\\\g<0>", pattern).replace("*", "%").replace("?", "_")
    )
    return F.col("file_name").like(like_pattern)


def select_files(
    files: DataFrame, layout: ExportLayout, pattern: str = CSV_PATTERN
) -> DataFrame:
    """Filter files by export kind and a file name glob that supports ``*`` and ``?``."""
    return files.filter((F.col("kind") == layout.kind) & _file_name_matches(pattern))


def content_hash() -> Column:
    """Return the SHA-256 hash of the file content, used to detect duplicates."""
    return F.sha2("content", 256)


def read_records(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each file using its own header. See :func:`csv_text.to_columns` for the schema."""
    blocks = csv_text.record_blocks(F.col("text"), _RECORDS_PER_BLOCK)
    records = (
        files.withColumn("text", csv_text.file_text(F.col("content"), layout))
        .withColumn("header", csv_text.first_record(F.col("text")))
        .withColumn("arrangement", csv_text.arrangement(F.col("header"), layout))
        .select(
            "file_name", "arrangement", F.posexplode(blocks).alias("block_no", "block")
        )
        .repartition("file_name", "block_no")
        .select(
            "*",
            F.posexplode(csv_text.all_records(F.col("block"))).alias("place", "record"),
        )
    )
    return csv_text.to_columns(records.filter("block_no > 0 OR place > 0"), layout)


def check_headers(files: DataFrame, pattern: str = CSV_PATTERN) -> DataFrame:
    """Report missing, extra and reordered headers per file. For duplicate files, ``copy_of``
    holds the ID of the earliest file with the same kind and content."""
    is_export = F.col("kind").isin(
        [layout.kind for layout in LAYOUTS]
    ) & _file_name_matches(pattern)
    checks = materialize(_compare_headers(files.filter(is_export)), "headers")
    dedup_keys = ["kind", "digest"]
    originals = checks.groupBy(*dedup_keys).agg(F.min("file_id").alias("copy_of"))
    joined_df = lookup_join(
        checks, originals, dedup_keys, hot=detect_hot_keys(checks, "digest")
    )
    return joined_df.withColumn("copy_of", F.nullif("copy_of", "file_id")).drop(
        "digest"
    )


def _lookup_by_kind(expr_fn: Callable[[ExportLayout], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == layout.kind, expr_fn(layout)) for layout in LAYOUTS)
    )


def _compare_headers(files: DataFrame) -> DataFrame:
    header = csv_text.first_record(
        _lookup_by_kind(partial(csv_text.file_text, F.col("content")))
    )
    expected = _lookup_by_kind(lambda layout: F.lit(list(layout.headings.values())))
    actual = F.coalesce(csv_text.headings(F.col("header")), F.array())
    # array_intersect preserves the order of its first argument.
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )

    def format_headers(headers: Column) -> Column:
        return F.array_join(F.sort_array(headers), "|")

    return files.withColumn("header", header).select(
        "file_id",
        "kind",
        "file_name",
        format_headers(F.array_except(expected, actual)).alias("missing_headers"),
        format_headers(F.array_except(actual, expected)).alias("extra_headers"),
        is_reordered.alias("reordered"),
        content_hash().alias("digest"),
    )
