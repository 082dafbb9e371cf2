"""Mitigate data skew by salting hot keys, based on a table of row counts per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.session import get_shuffle_partitions
from renewcast.sources.storage import create_local_dataframe

_MIN_ROWS_PER_SALT = 64


@dataclass(frozen=True, eq=False)
class Salts:
    """The number of salt buckets for each hot value of ``key``, indexed by the value's hash."""

    key: str
    ways: dict[int, int]

    @classmethod
    def plan(cls, counts: DataFrame, key: str, count_col: str) -> "Salts":
        """Plan salt buckets for each hot key, sized at half an average shuffle partition.

        The number of hot keys is less than twice the partition count, which bounds the data that
        is collected and broadcast. ``counts`` is read twice, so it should be materialised.
        """
        total_rows, max_count = counts.agg(F.sum(count_col), F.max(count_col)).first()
        num_buckets = 2 * get_shuffle_partitions(counts.sparkSession)
        rows_per_salt = max(_MIN_ROWS_PER_SALT, (total_rows or 0) / num_buckets)
        if (max_count or 0) <= rows_per_salt:
            return cls(key, {})
        hot_keys = counts.filter(F.col(count_col) > rows_per_salt)
        return cls(
            key,
            dict(
                hot_keys.select(
                    F.xxhash64(key), F.ceil(F.col(count_col) / rows_per_salt)
                ).collect()
            ),
        )

    def deal(self, df: DataFrame, salt_by: Column | str) -> DataFrame:
        """Assign each row a ``salt``: a 1-based bucket for hot keys, otherwise 0.

        The partition id is hashed with ``salt_by`` so that even identical rows can be spread out.
        """
        row_hash = F.xxhash64(salt_by, F.spark_partition_id())
        salt = F.coalesce(F.pmod(row_hash, F.col("_ways")) + 1, F.lit(0)).cast("int")
        return self._with_ways(df).withColumn("salt", salt).drop("_ways")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every ``salt`` of its key."""
        salts = F.coalesce(F.sequence(F.lit(1), "_ways"), F.array(F.lit(0)))
        return self._with_ways(df).withColumn("salt", F.explode(salts)).drop("_ways")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_by: Column | str,
        strategy: str = "",
    ) -> DataFrame:
        """Inner join ``df`` to ``lookup`` (one row per key), with an optional ``strategy`` hint."""
        join_keys = [self.key]
        if self.ways:
            df = self.deal(df, salt_by)
            lookup = self.repeat(lookup)
            join_keys = [self.key, "salt"]
        return df.join(lookup.hint(strategy) if strategy else lookup, join_keys).drop(
            "salt"
        )

    def _with_ways(self, df: DataFrame) -> DataFrame:
        hot_keys = create_local_dataframe(
            df.sparkSession, self.ways.items(), "_hash bigint, _ways int"
        )
        join_condition = F.xxhash64(self.key) == F.col("_hash")
        return df.join(F.broadcast(hot_keys), join_condition, "left").drop("_hash")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Inner join ``df`` to a materialised ``lookup``, salting by its per-key row ``count``."""
    return Salts.plan(lookup, key, "count").join(df, lookup, salt_by)
