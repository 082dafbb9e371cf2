"""Shared source, checkpoint and micro-batch handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from renewcast.sources.filesystem import temporary_scope
from renewcast.sources.storage import materialize
from renewcast.sources.tables import SCHEMAS
from renewcast.sources.versioned import BatchLog, VersionedTable


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema.

    A backlog is processed ``files_per_batch`` files at a time to limit the work lost on failure.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{input_dir}/{{{name}.parquet}}")


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    Spark replays an interrupted batch with the same batch number. The tables skip batch numbers
    that are already committed, which gives exactly-once semantics.
    """

    spark: SparkSession
    folder: str

    def shape(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, number: int) -> None:
        """Write one micro-batch to the job's tables. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. ``every`` is a trigger interval such as ``10 minutes``;
        if omitted, the query processes all available input and stops."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scope():
                self.store(batch_df, batch_id + 1)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.shape(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def log(self, name: str, schema: str) -> BatchLog:
        """Return the job's append-only table with the given name."""
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)


class UpsertJob(StreamJob):
    """A job that maintains one table by upserting the keys affected by each batch."""

    schema: ClassVar[str]
    key: ClassVar[Sequence[str]]

    @property
    def table(self) -> VersionedTable:
        """The target table."""
        return VersionedTable(self.spark, f"{self.folder}/table", self.schema, self.key)

    def add(
        self, number: int, totals_df: DataFrame, merge_aggs: Sequence[Column]
    ) -> None:
        """Merge a batch's totals (one row per key) into the stored totals using ``merge_aggs``."""
        if self.table.version() is not None:
            deltas_df = materialize(totals_df, "totals")
            existing_df = self.table.read(keys=deltas_df.select(*self.key))
            totals_df = (
                existing_df.unionByName(deltas_df).groupBy(*self.key).agg(*merge_aggs)
            )
        self.table.replace(number, totals_df)

    def result(self) -> DataFrame:
        return self.table.read()


class AggregateJob(UpsertJob):
    """A job whose :meth:`shape` is a streaming aggregation by the table's key. Spark keeps the
    running totals in its state store and emits only updated rows."""

    def store(self, batch_df: DataFrame, number: int) -> None:
        if self.table.version() == number:
            # The batch is already committed, but it must be evaluated to advance the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.table.replace(number, batch_df)
