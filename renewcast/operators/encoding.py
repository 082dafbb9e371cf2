"""Categorical feature encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.operators.joins import lookup_join
from renewcast.operators.ordered import position, scan_large_groups

_MAX_BROADCAST_ENTRIES = 100_000


def category_count_aggs(column: str, categories: Mapping[str, str]) -> list[Column]:
    """Build one count aggregate per category. ``categories`` maps output names to values."""
    value = F.col(column)
    return [
        F.count_if(value == category).alias(name)
        for name, category in categories.items()
    ]


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of string columns as ``(column_name, value, index)``.

    Each column's values are indexed from 0 in code point order.
    """
    values = df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    numbered = scan_large_groups(values, ["column_name"], ["value"], place=position())
    return numbered.select(
        "column_name", "value", (F.col("place") - 1).cast("int").alias("index")
    )


def one_hot_encode(
    df: DataFrame, vocabularies: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """One-hot encode each column in ``prefixes`` as ``<prefix>_index`` and ``<prefix>_flags``.

    The flags array has one element per vocabulary entry. Out-of-vocabulary values get a null
    index and an all-zero array.
    """
    vocab_filters = {
        prefix: F.col("column_name") == column for column, prefix in prefixes.items()
    }
    vocab_sizes = vocabularies.agg(*map(F.count_if, vocab_filters.values())).first()
    for (column, prefix), size in zip(prefixes.items(), vocab_sizes):
        index_name = f"{prefix}_index"
        vocabulary = vocabularies.filter(vocab_filters[prefix]).select(
            F.col("value").alias(column), F.col("index").alias(index_name)
        )
        if size <= _MAX_BROADCAST_ENTRIES:
            vocabulary = F.broadcast(vocabulary)
        one_hot = _one_hot_array(F.col(index_name), size)
        df = lookup_join(df, vocabulary, [column]).withColumn(
            f"{prefix}_flags", one_hot
        )
    return df


def _one_hot_array(index: Column, size: int) -> Column:
    def zeros(count: Column | int) -> Column:
        return F.array_repeat(F.lit(0), count)

    one_hot = F.concat(zeros(index), F.array(F.lit(1)), zeros(size - 1 - index))
    return F.coalesce(one_hot, zeros(size))
