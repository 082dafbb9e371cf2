"""Value counts and heavy-hitter detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.functions.text import format_percent
from renewcast.operators.ordered import GroupTotal, position, scan_large_groups
from renewcast.operators.skew import count_rows_per_bucket


def compute_value_counts(
    df: DataFrame, column: str, group: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, share and rank of each non-null value of a column within each group.

    Ranks are by descending count, with ties broken by value. Supports high-cardinality columns
    such as ids.
    """
    counts = (
        df.dropna(subset=column)
        .groupBy(*group, column)
        .agg(F.count("*").alias("n_rows"))
    )
    n_rows = F.col("n_rows")
    ranked = scan_large_groups(
        counts,
        group,
        [-n_rows, column],
        value_rank=position(),
        _total=GroupTotal(n_rows),
    )
    share = n_rows / F.col("_total")
    return ranked.select(
        *counts.columns,
        share.alias("share"),
        format_percent(share).alias("percent_text"),
        "value_rank",
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows, with
    their ``n_rows`` and the ``total_rows``.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, so the second pass only shuffles and counts the values in those buckets.
    """
    values = df.select(column).dropna()
    buckets = count_rows_per_bucket(values, column)
    total = sum(buckets.sizes.values())
    heavy_buckets = [
        bucket for bucket, size in buckets.sizes.items() if size / total >= min_share
    ]
    return (
        values.filter(buckets.number.isin(heavy_buckets))
        .groupBy(column)
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(total).cast("bigint").alias("total_rows"),
        )
        .filter(F.col("n_rows") / F.col("total_rows") >= min_share)
    )
