"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Text is never
truncated, all columns are nullable, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.checkpoints import checkpoint_result
from renewcast.llm.corpus import read_corpus_table, unpack_row, pack_row
from renewcast.llm.jaccard_join import drop_near_duplicates
from renewcast.llm.line_dedup import remove_repeated_lines
from renewcast.llm.mixing import compute_balanced_mixture, mix_sources
from renewcast.llm.packing import pack_documents
from renewcast.llm.quality_rules import apply_quality_rules, train_quality_model
from renewcast.llm.queries import read_training_labels

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts always fail. Thresholds
    are inclusive, and duplicate rows get the same result."""
    model = train_quality_model(docs, read_training_labels(spark, sf_dir))
    return unpack_row(
        apply_quality_rules(pack_row(docs, F.col("text")), model).filter("kept")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line blocks and recompute ``n_chars``. Documents that become blank are
    dropped; already blank ones are unchanged. Duplicate rows count once and get the same result.
    """
    passthrough_row = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_lines(docs.select(passthrough_row, "doc_id", "text"))
    filtered_df = deduped_df.filter(
        (F.col("removed_chars") == 0) | F.col("text").rlike(r"\S")
    )
    return unpack_row(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, breaking ties by text
    hash. Null and empty texts are never clustered, and duplicate rows are kept once."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents selected for a source-balanced mixture, ordered by position. Null
    sources are pooled with very small sources, and duplicate rows count as separate documents.
    """
    mixed_df = mix_sources(
        pack_row(docs, F.col("doc_id"), F.col("source")), compute_balanced_mixture(docs)
    )
    return unpack_row(mixed_df.filter("position IS NOT NULL").orderBy("position"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks, with token IDs, assigned to sequences and steps
    in storage order. Every row is packed, including duplicates. A null or empty text produces
    only the end-of-document token."""
    storage_order = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return pack_documents(docs, order=storage_order).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
