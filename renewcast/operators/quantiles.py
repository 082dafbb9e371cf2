"""Exact quantiles and equal-frequency binning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.operators.ordered import GroupTotal, RunningSum, scan_large_groups


def compute_exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute the named quantiles and the non-null count, ``n_values``, for each group.

    A quantile lies at rank p(n - 1). Without ``interpolate`` the rank is rounded down, so the
    result is always an observed value.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This counts
    each value instead and derives the quantiles from a cumulative count computed in slices.
    """
    counts = (
        df.dropna(subset=column).groupBy(*group, column).agg(F.count("*").alias("_n"))
    )
    ranked = scan_large_groups(
        counts,
        group,
        [column],
        _through=RunningSum(F.col("_n")),
        _total=GroupTotal(F.col("_n")),
    )

    def build_quantile_expr(probability: float) -> Column:
        rank = probability * (F.col("_total") - 1)
        lower = F.min(F.when(F.col("_through") > F.floor(rank), F.col(column)))
        if not interpolate:
            return lower
        upper = F.min(F.when(F.col("_through") > F.ceil(rank), F.col(column)))
        return lower + (upper - lower) * F.min(rank - F.floor(rank))

    return ranked.groupBy(*group).agg(
        F.sum("_n").alias("n_values"),
        *(
            build_quantile_expr(float(probability)).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def assign_quantile_bins(df: DataFrame, column: str, bins: int = 4) -> DataFrame:
    """Add each row's 0-based equal-frequency ``bin`` with its ``lower_edge`` and ``upper_edge``.

    Bins are closed on the right and the first includes the minimum. Equal values share a bin, so
    duplicate edges leave a bin empty.
    """
    quantiles = {f"edge_{i}": i / bins for i in range(bins + 1)}
    edge_values = (
        compute_exact_quantiles(df, [], column, quantiles).select(*quantiles).first()
    )
    edges = F.lit(list(edge_values)).cast("array<double>")
    value, bin_index = F.col(column), F.col("bin")
    inner_edges_below = F.size(
        F.filter(F.slice(edges, 2, bins - 1), lambda edge: edge < value)
    )
    return df.withColumn(
        "bin", F.when(value.isNotNull(), inner_edges_below)
    ).withColumns(
        {
            "lower_edge": F.get(edges, bin_index),
            "upper_edge": F.get(edges, bin_index + 1),
        }
    )
