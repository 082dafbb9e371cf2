"""Bloom filtering to drop wide, non-matching rows before they are shuffled for a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 18


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose ``join_key`` may occur in ``keys_df``.

    False positives are possible, so an exact join must follow. Only a bitmap of at most 262,144
    words is broadcast. With tens of millions of keys the bitmap saturates and every row passes.
    """
    word_idx = F.shiftrightunsigned(F.xxhash64(join_key), 64 - _WORD_BITS)
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({join_key}) & 63))")
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
