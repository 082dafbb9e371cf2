"""Streaming ingestion of delivered usage files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.operators.joins import lookup_join
from renewcast.sources import csv_text, export_files
from renewcast.sources.layouts import ACTIVITY
from renewcast.sources.storage import materialize
from renewcast.sources.versioned import BatchLog
from renewcast.streaming.base import StreamJob


class ActivityFileLoader(StreamJob):
    """Appends records from a stream of delivered files, deduplicating files by content hash."""

    @property
    def loaded(self) -> BatchLog:
        """The content hash and file ID of each ingested file."""
        return self.log("loaded", "digest string, file_id bigint")

    @property
    def records(self) -> BatchLog:
        """The accepted records."""
        return self.log("records", f"file_name string, {ACTIVITY.schema}")

    @property
    def quarantine(self) -> BatchLog:
        """The records rejected for having more fields than their header."""
        return self.log("quarantine", "file_name string, rejected_record string")

    def shape(self, stream_df: DataFrame) -> DataFrame:
        return export_files.select_files(stream_df, ACTIVITY)

    def store(self, batch_df: DataFrame, number: int) -> None:
        # Deduplicate by hash to avoid shuffling file contents.
        digest = export_files.content_hash().alias("digest")
        digests_df = batch_df.groupBy(digest).agg(F.min("file_id").alias("file_id"))
        self.loaded.append(
            number, lookup_join(digests_df, self.loaded.read(), ["digest"], "left_anti")
        )
        new_files_df = batch_df.join(self.loaded.read([number]), "file_id", "left_semi")
        records_df = materialize(
            export_files.read_records(new_files_df, ACTIVITY), "records"
        )
        self.quarantine.append(number, csv_text.rejected(records_df))
        self.records.append(number, csv_text.accepted(records_df))

    def result(self) -> DataFrame:
        return self.records.read().drop("file_name")
