"""Crash-safe Parquet tables that are updated incrementally in batches.

Each batch is written to its own directory and becomes visible only once its commit marker exists.
Committed directories are never rewritten or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from renewcast.operators.columns import union_by_name
from renewcast.operators.joins import lookup_join
from renewcast.operators.skew import (
    bucket_number,
    count_rows_per_bucket,
    detect_hot_keys,
    get_salt_count,
)
from renewcast.session import get_shuffle_partitions
from renewcast.sources import filesystem
from renewcast.sources.storage import create_local_dataframe

_MARKER, _LAYOUT = "_FINISHED", "_LAYOUT"
_BUCKET_BITS = 16
_MAX_RANGES = 64

# Parquet skips pages using their min/max bucket statistics, so small pages prune more precisely.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table of numbered batches."""

    spark: SparkSession
    path: str
    schema: str

    def folder(self, number: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/{number}"

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = filesystem.glob_paths(self.spark, f"{self.path}/*/{_MARKER}")
        return sorted(int(marker.split("/")[-2]) for marker in markers)

    def append(self, number: int, df: DataFrame, **options: str) -> None:
        """Write and commit a batch, unless this batch number is already committed."""
        if not filesystem.exists(self.spark, f"{self.folder(number)}/{_MARKER}"):
            df.write.options(**options).parquet(self.folder(number), mode="overwrite")
            self.finish(number)

    def finish(self, number: int) -> None:
        """Commit a fully written batch by creating its marker file."""
        filesystem.write_text(self.spark, f"{self.folder(number)}/{_MARKER}", "")

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_numbers = self.batches() if batch_numbers is None else batch_numbers
        if not batch_numbers:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder, batch_numbers)
        )


class _VersionFolders(NamedTuple):
    """The directories that make up a version: an optional snapshot and subsequent change sets."""

    snapshot: str | None
    changes: list[str]


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table in which each version replaces all rows for a set of keys.

    Each version stores only its changes. Rows are sorted by a hash of the first key column, so
    key lookups skip unrelated directories and pages. Once ``snapshot_every`` change sets have
    accumulated, they are compacted into one. A full snapshot is written instead only when they
    reach a quarter of the table's size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 20

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        committed = [*self._log("snapshots").batches(), *self._log("changes").batches()]
        return max(committed, default=None)

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot. No-op if the table already has a version."""
        if self.version() is None:
            self._store_snapshot(version, df)

    def replace(
        self, version: int, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, removing all existing rows whose key appears in ``df`` or ``keys``.

        Repeating the latest version is idempotent, so a batch can be replayed after a restart.
        """
        latest = self.version()
        if latest is not None and version < latest:
            raise ValueError(
                f"{self.path} has moved on from version {version} to {latest}"
            )
        change_dfs = [df.withColumn("_removed", F.lit(False))]
        if keys is not None:
            change_dfs.append(keys.select(*self.key, F.lit(True).alias("_removed")))
        versioned_df = union_by_name(change_dfs).withColumn(
            "_version", F.lit(version).cast("bigint")
        )
        self._store_changes("changes", version, versioned_df)

        snapshot_dir, change_dirs = self._folders(version)
        if len(change_dirs) >= self.snapshot_every:
            changes_size = sum(
                filesystem.size(self.spark, path) for path in change_dirs
            )
            if snapshot_dir and 4 * changes_size < filesystem.size(
                self.spark, snapshot_dir
            ):
                self._store_changes("merged", version, self._net_changes(change_dirs))
            else:
                self._store_snapshot(version, self.read(version))

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest committed version.

        ``keys`` filters the read on one or more leading key columns. It is evaluated more than
        once, so it should come directly from a materialized table.
        """
        snapshot_dir, change_dirs = self._folders(
            float("inf") if version is None else version
        )
        if not snapshot_dir and not change_dirs:
            return create_local_dataframe(self.spark, [], self.schema)
        buckets = None if keys is None else self._buckets_of(keys)
        distinct_keys = None if keys is None else keys.distinct()

        dfs = []
        if change_dirs:
            changes_df = self._net_changes(change_dirs, buckets)
            upserts_df = changes_df.filter("NOT _removed")
            dfs.append(
                upserts_df
                if keys is None
                else lookup_join(upserts_df, distinct_keys, keys.columns, "semi")
            )
        if snapshot_dir:
            layout = json.loads(
                filesystem.read_text(self.spark, f"{snapshot_dir}/{_LAYOUT}")
            )
            salt_count = get_salt_count(
                bucket_number(self.key[:1], layout["buckets"]), dict(layout["hot"])
            )
            snapshot_df = self._scan([snapshot_dir], "_folder int", buckets)
            if keys is not None:
                partition_values = ", ".join(
                    map(str, [-1, *np.unique(buckets >> layout["shift"])])
                )
                snapshot_df = snapshot_df.filter(f"_folder IN ({partition_values})")
                snapshot_df = lookup_join(
                    snapshot_df, distinct_keys, keys.columns, "semi", salt_count
                )
            if change_dirs:
                replaced_keys = self._scan(
                    change_dirs, "_version bigint", buckets
                ).select(*self.key)
                snapshot_df = lookup_join(
                    snapshot_df, replaced_keys.distinct(), self.key, "anti", salt_count
                )
            dfs.append(snapshot_df)
        columns = StructType.fromDDL(self.schema).names
        return union_by_name(df.selectExpr(*columns) for df in dfs)

    def changed_keys(self, after: int, through: int) -> DataFrame:
        """Return the keys upserted or deleted in the version range ``(after, through]``."""
        log = self._log("changes")
        versions = [number for number in log.batches() if after < number <= through]
        return log.read(versions).select(*self.key).distinct()

    def obsolete_folders(self, min_active_version: int) -> list[str]:
        """List the directories that can be deleted once no reader needs an earlier version."""
        snapshot_dir, change_dirs = self._folders(min_active_version)
        logs = map(self._log, ("snapshots", "merged", "changes"))
        candidates = (
            log.folder(v)
            for log in logs
            for v in log.batches()
            if v <= min_active_version
        )
        latest_dir = self._log("changes").folder(min_active_version)
        return [
            path
            for path in candidates
            if path not in (snapshot_dir, latest_dir, *change_dirs)
        ]

    def _log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/{name}", self.schema)

    def _folders(self, version: float) -> _VersionFolders:
        def list_versions(log_name: str, after: Sequence[int]) -> list[int]:
            since = max(after, default=-1)
            return [
                number
                for number in self._log(log_name).batches()
                if since < number <= version
            ]

        snapshot_versions = list_versions("snapshots", [])[-1:]
        merged_versions = list_versions("merged", snapshot_versions)[-1:]
        change_versions = list_versions(
            "changes", [*snapshot_versions, *merged_versions]
        )
        return _VersionFolders(
            next(map(self._log("snapshots").folder, snapshot_versions), None),
            [
                *map(self._log("merged").folder, merged_versions),
                *map(self._log("changes").folder, change_versions),
            ],
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket = F.shiftrightunsigned(F.xxhash64(self.key[0]), 64 - _BUCKET_BITS)
        return df.withColumn("_bucket", bucket.cast("int"))

    def _buckets_of(self, keys: DataFrame) -> np.ndarray:
        """Collect the sorted, distinct bucket IDs for ``keys`` (at most 65,536 IDs)."""
        return np.sort(
            self._with_bucket(keys).select("_bucket").distinct().toArrow()["_bucket"]
        )

    def _scan(
        self, paths: list[str], extra_schema: str, buckets: np.ndarray | None
    ) -> DataFrame:
        df = self.spark.read.schema(
            f"{self.schema}, _bucket int, {extra_schema}"
        ).parquet(*paths)
        return df if buckets is None else df.filter(_build_bucket_range_filter(buckets))

    def _net_changes(
        self, change_dirs: list[str], buckets: np.ndarray | None = None
    ) -> DataFrame:
        """Return the latest change for each key, including tombstones."""
        changes_df = self._scan(
            change_dirs, "_removed boolean, _version bigint", buckets
        )
        if len(change_dirs) == 1:
            return changes_df
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        salt_count = detect_hot_keys(changes_df, *self.key)
        return lookup_join(
            changes_df, latest_versions_df, [*self.key, "_version"], "semi", salt_count
        )

    def _store_changes(self, log_name: str, version: int, df: DataFrame) -> None:
        sorted_df = self._with_bucket(df).sortWithinPartitions("_bucket")
        self._log(log_name).append(version, sorted_df, **_SMALL_PAGE_OPTIONS)

    def _store_snapshot(self, version: int, df: DataFrame) -> None:
        """Write a snapshot partitioned by bucket range, with about one directory per eight shuffle
        partitions. Record hot keys in the layout metadata so readers need not detect them.
        """
        log = self._log("snapshots")
        snapshot_dir = log.folder(version)
        shift = max(
            _BUCKET_BITS - (get_shuffle_partitions(self.spark) // 16).bit_length(), 0
        )
        bucketed_df = self._with_bucket(df).withColumn(
            "_folder", F.shiftright("_bucket", shift)
        )
        sorted_df = bucketed_df.hint("rebalance", "_folder").sortWithinPartitions(
            "_folder", "_bucket"
        )
        writer = sorted_df.write.options(
            partitionOverwriteMode="static", **_SMALL_PAGE_OPTIONS
        )
        writer.parquet(snapshot_dir, mode="overwrite", partitionBy="_folder")

        bucket_counts = count_rows_per_bucket(
            self._scan([snapshot_dir], "_folder int", None), self.key[0]
        )
        hot_buckets = list(bucket_counts.hot_parts(self.spark).items())
        layout = {"shift": shift, "buckets": bucket_counts.count, "hot": hot_buckets}
        filesystem.write_text(
            self.spark, f"{snapshot_dir}/{_LAYOUT}", json.dumps(layout)
        )
        log.finish(version)


def _build_bucket_range_filter(buckets: np.ndarray) -> str:
    """Build a range predicate for Parquet page skipping, splitting at the largest bucket gaps."""
    if not len(buckets):
        return "false"
    gap_indices = np.sort(np.argsort(np.diff(buckets))[1 - _MAX_RANGES :])
    ranges = [
        (int(group[0]), int(group[-1])) for group in np.split(buckets, gap_indices + 1)
    ]
    if sum(last - first for first, last in ranges) > 0.75 * 2**_BUCKET_BITS:
        return "true"
    return " OR ".join(
        f"(_bucket >= {first} AND _bucket <= {last})" for first, last in ranges
    )
