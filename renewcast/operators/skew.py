"""Data skew detection: find hot keys with too many rows for one task.

Rows are counted in a fixed number of hash buckets, which keeps the shuffle small regardless of key
cardinality. A hot key appears as a bucket with a row count far above the average.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.functions.text import map_values
from renewcast.session import get_shuffle_partitions

HOT_KEY_ROWS_CONF = "spark.renewcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_MIN_BUCKETS = 1024
_OVERSIZED_KEY_BUCKETS = 16_384

# Salted keys are hash partitioned, so each partition needs several for an even distribution.
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True, eq=False)
class BucketCounts:
    """Row counts (``sizes``) for ``count`` hash buckets; ``number`` is the bucket ID expression."""

    count: int
    number: Column
    sizes: dict[int, int]

    def hot_parts(self, spark: SparkSession) -> dict[int, int]:
        """Return the salt count for each hot bucket.

        A bucket is hot if its row count exceeds both twice the average and the average plus
        ``spark.renewcast.hotKeyRows``.
        """
        threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
        total = sum(self.sizes.values())
        num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        limit = total / self.count + max(threshold, total / self.count)
        hot_buckets = {
            bucket_id: size for bucket_id, size in self.sizes.items() if size > limit
        }
        return {
            bucket_id: max(2, math.ceil(num_salts * size / total))
            for bucket_id, size in hot_buckets.items()
        }


def bucket_number(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash the key columns into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def get_salt_count(bucket_id: Column, salt_counts: Mapping[int, int]) -> Column | None:
    """Return each row's salt count (1 unless its bucket is hot), or None if no bucket is hot."""
    if not salt_counts:
        return None
    return F.when(
        bucket_id.isin(*salt_counts), map_values(bucket_id, salt_counts)
    ).otherwise(1)


def count_rows_per_bucket(rows: DataFrame, *keys: str) -> BucketCounts:
    """Scan the keys and count rows per hash bucket, using several buckets per shuffle partition."""
    return _compute_bucket_counts(rows, [keys])[0]


def detect_hot_keys(rows: DataFrame, *keys: str) -> Column | None:
    """Return an expression for each key's salt count, or None if no key is hot.

    Keys that share a bucket with a hot key are salted too. This is harmless because the count only
    selects between exact algorithms. Scans the key columns, so ``rows`` should be materialized.
    """
    return hot_keys_of_each(rows, keys)[0]


def detect_oversized_keys(rows: DataFrame, key: str, limit: int) -> Column | None:
    """Return a predicate matching keys with over ``limit`` rows and any that share their buckets,
    or None if there are none. Scans the key column, so ``rows`` should be materialized.
    """
    bucket_id = bucket_number([key], _OVERSIZED_KEY_BUCKETS)
    oversized_keys = rows.groupBy(key).count().filter(F.col("count") > limit)
    oversized_buckets = [
        bucket for (bucket,) in oversized_keys.select(bucket_id).distinct().collect()
    ]
    return bucket_id.isin(oversized_buckets) if oversized_buckets else None


@lru_cache(maxsize=8)
def hot_keys_of_each(rows: DataFrame, *keys: tuple[str, ...]) -> list[Column | None]:
    """Return the :func:`detect_hot_keys` result for several keys of one table in a single scan."""
    return [
        get_salt_count(counts.number, counts.hot_parts(rows.sparkSession))
        for counts in _compute_bucket_counts(rows, keys)
    ]


def _compute_bucket_counts(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> list[BucketCounts]:
    num_buckets = max(
        _MIN_BUCKETS, _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    bucket_counts = [
        BucketCounts(num_buckets, bucket_number(key, num_buckets), {}) for key in keys
    ]
    bucket_ids = rows.select(
        F.posexplode(F.array(*(counts.number for counts in bucket_counts)))
    )
    for key_index, bucket_id, size in (
        bucket_ids.groupBy("pos", "col").count().collect()
    ):
        bucket_counts[key_index].sizes[bucket_id] = size
    return bucket_counts
