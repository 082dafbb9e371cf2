"""Queries that run each corpus operator on a directory of tables with its default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import read_corpus_table
from renewcast.llm.exact_dedup import mark_exact_duplicates
from renewcast.llm.jaccard_join import cluster_near_duplicates
from renewcast.llm.line_dedup import remove_repeated_lines
from renewcast.llm.mixing import compute_balanced_mixture, mix_sources
from renewcast.llm.packing import pack_documents
from renewcast.llm.quality_classifier import score_quality, train_quality_classifier
from renewcast.llm.quality_rules import (
    STATISTIC_COLUMNS,
    apply_quality_rules,
    train_quality_model,
)
from renewcast.llm.secret_scan import KNOWN_FORMATS, find_secrets
from renewcast.llm.substring_dedup import remove_repeated_substrings

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the exact duplicate with the largest id."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return mark_exact_duplicates(docs, keep="largest", with_text=False)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by known format, their spans' digest, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        formatted = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(formatted, ",")

    kinds = [secret_format.kind for secret_format in KNOWN_FORMATS]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings("secrets").alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, train_quality_classifier(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter result."""
    docs = _read_documents(spark, data_dir)
    scored = apply_quality_rules(
        docs, train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "probability"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a source-balanced mixture."""
    docs = _read_documents(spark, data_dir).select("doc_id", "source")
    return mix_sources(docs, compute_balanced_mixture(docs))


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens, with a checksum for each piece."""
    pieces = pack_documents(_read_documents(spark, data_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
