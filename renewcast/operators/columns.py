"""Validated projections for tables with a schema contract."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(
    available: Iterable[str], required: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"{table_name} lacks the columns {missing}")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    require_columns(df.columns, names)
    return df.drop(*names)


def select_features_and_label(
    df: DataFrame,
    label: str,
    features: Sequence[str] | None = None,
    key_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the key, label and features, in that order. Features default to all other columns."""
    features = df.drop(*key_cols, label).columns if features is None else features
    required = (*key_cols, label, *features)
    require_columns(df.columns, required)
    return df.selectExpr(*(f"`{name}`" for name in required))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns in order, preventing later filters from re-evaluating expensive expressions.

    Catalyst inlines an expression into every filter it pushes down, so a parsed date would be
    parsed again for each null check. Filters on a generator's output are not pushed down.
    Each generator also gets its own codegen method, small enough for the JVM to compile quickly.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df
