"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY, _SALT = "_lookup_key", "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    ``hot`` is the number of salt buckets per key, as returned by ``skew.detect_hot_keys``. A hot
    key's rows are salted round-robin, and its lookup rows are replicated for each salt value. Rows
    are sorted first so that salting is deterministic across task retries.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small and splits any partition
    that is still skewed. AQE only splits a join whose inputs both come directly from a shuffle,
    which is not the case when ``lookup_df`` has just been grouped by the join key. Packing the
    keys into a struct forces a separate shuffle on each side.
    """
    if hot is not None:
        row_hash = F.xxhash64(*(f"`{name}`" for name in df.columns))
        sorted_df = df.sortWithinPartitions(F.when(hot > 1, row_hash))
        df = sorted_df.withColumn(
            _SALT, (F.monotonically_increasing_id() % hot).cast("int")
        )
        lookup_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), hot - 1))
        )
        return lookup_join(df, lookup_df, [*join_keys, _SALT], how).drop(_SALT)
    key_struct = F.struct(*join_keys)
    packed_df = lookup_df.withColumn(_KEY, key_struct).drop(*join_keys)
    return df.join(packed_df, key_struct == F.col(_KEY), how).drop(_KEY)
