"""Sort-based exact deduplication of texts, using only built-in Spark expressions.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with the previous one. Equality is never decided
by a hash.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.llm.checkpoints import checkpoint, checkpoint_result
from renewcast.llm.corpus import unpack_row
from renewcast.llm.salting import Salts

_SPLITTER_BYTES = 32

# Fraction of rows sampled to detect skewed groups. Affects partition balance, never the result.
_PROBE_FRACTION = 0.02


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z, and replace null with an empty string."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.coalesce(F.when(is_ascii, F.lower(text)).otherwise(translated), F.lit(""))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalised: Column | None = None,
    with_text: bool = True,
) -> DataFrame:
    """Mark duplicate rows by ``normalised`` text, which defaults to :func:`lower_ascii` of ``text``.

    Returns every row with ``keep_id`` (the smallest or largest id in its group), ``group_size``,
    ``kept`` and ``text_sha256`` (the hash of the normalised text). If ``with_text`` is false, the
    original text is dropped, which halves the shuffle size.

    Exactly one row per group is kept, even with tied ids or repeated rows. A row with a null id is
    kept only if its group has no non-null id. Null and empty texts form one group. Texts are
    compared in full regardless of length. Large groups are salted into partial groups, which are
    merged by sorting one representative from each. Other columns pass through unless an output
    column has the same name, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    content = (lower_ascii(F.col("text")) if normalised is None else normalised).cast(
        "binary"
    )
    row = F.struct("*") if with_text else F.struct("*").dropFields("text")

    def prepare_for_sort(df: DataFrame) -> DataFrame:
        df = df.select(row.alias("row"), "doc_id", content.alias("content"))
        return df.withColumn("range_key", _range_key(F.col("content")))

    def build_sorted_runs() -> DataFrame:
        sample_groups = prepare_for_sort(docs.sample(_PROBE_FRACTION, seed=0)).groupBy(
            "range_key"
        )
        sizes = checkpoint(
            sample_groups.agg((F.count("*") / _PROBE_FRACTION).alias("size")),
            "group-sizes",
        )
        salts = Salts.plan(sizes, "range_key", "size")
        # Omit a constant salt: Spark would not recognise that the partitioning satisfies the windows, and reshuffle.
        ranges = ["range_key", "salt"] if salts.ways else ["range_key"]
        is_representative = F.col("kept") & (F.col("salt") > 0)
        runs = _assign_duplicate_runs(
            salts.deal(prepare_for_sort(docs), "doc_id"), ranges, id_order
        ).withColumns(
            {
                "sha256": F.sha2("content", 256),
                "content": F.when(is_representative, F.col("content")),
            }
        )
        return _with_run_totals(runs, ranges, F.lit(1))

    runs = checkpoint_result(docs.sparkSession, "sorted-runs", build_sorted_runs)
    merged = _merge_partial_groups(runs.filter("salt > 0"), id_order)
    return unpack_row(
        runs.filter("salt = 0").select(*merged.columns).union(merged),
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=F.col("kept"),
        text_sha256=F.col("sha256"),
    )


def _range_key(content: Column) -> Column:
    """Build the range partition key from a prefix and hash of the content. Full texts would make the
    boundary sample unbounded in size; the hash lets texts with a shared prefix span partitions.
    """
    prefix = F.substring(content, 1, _SPLITTER_BYTES)
    return F.concat(prefix, F.unhex(F.hex(F.xxhash64(content))))


def _assign_duplicate_runs(
    df: DataFrame, ranges: list[str], id_order: Column
) -> DataFrame:
    """Sort by content, number each ``run`` of consecutive duplicates and mark its first row ``kept``."""
    sort_window = Window.partitionBy(*ranges).orderBy("content", id_order)
    cumulative_window = sort_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.repartitionByRange(*ranges)
        .withColumn(
            "kept", ~F.lag("content").over(sort_window).eqNullSafe(F.col("content"))
        )
        .withColumn("run", F.count_if("kept").over(cumulative_window))
    )


def _with_run_totals(runs: DataFrame, ranges: list[str], size: Column) -> DataFrame:
    run_window = Window.partitionBy(*ranges, "run")
    keep_id = F.max(F.when(F.col("kept"), F.col("doc_id"))).over(run_window)
    return runs.withColumns(
        {"keep_id": keep_id, "group_size": F.sum(size).over(run_window)}
    )


def _merge_partial_groups(parts: DataFrame, id_order: Column) -> DataFrame:
    """Merge salted partial groups, recomputing ``keep_id``, ``group_size`` and ``kept`` per full group."""
    parts = parts.withColumn("part", F.struct("range_key", "salt", "run"))
    representatives = parts.filter("kept").select(
        "part", "range_key", "content", "doc_id", F.col("group_size").alias("part_size")
    )
    runs = _assign_duplicate_runs(representatives, ["range_key"], id_order)
    groups = _with_run_totals(runs, ["range_key"], F.col("part_size")).select(
        "part", "keep_id", "group_size", F.col("kept").alias("part_kept")
    )
    joined = parts.select("part", "row", "sha256", "kept").join(groups, "part")
    is_kept = F.col("kept") & F.col("part_kept")
    return joined.select(
        "row", "sha256", "keep_id", "group_size", is_kept.alias("kept")
    )
