"""Streaming job that maintains account statuses from the nightly deal updates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from renewcast.jobs.updates import DealStore, refresh_accounts
from renewcast.plans.periods import account_status
from renewcast.settings import ReportingConfig
from renewcast.sources.versioned import VersionedTable
from renewcast.streaming.base import UpsertJob


@dataclass(frozen=True)
class AccountStatusJob(UpsertJob):
    """Maintains each account's latest period and status. Call :meth:`begin_with` before starting."""

    reporting: ReportingConfig

    schema = (
        "account_id string, period_no int, deal_id string, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, status string, n_periods bigint"
    )
    key = ("account_id",)

    @property
    def deals(self) -> DealStore:
        """The deal store, with all processed updates applied."""
        return DealStore(self.spark, self.folder)

    @property
    def table(self) -> VersionedTable:
        """The status table for this reporting date. Changing the date also affects accounts with
        no updates, so each date has its own table, initialized from all stored deals.
        """
        name = f"{self.reporting.as_of}_grace_{self.reporting.grace_months}"
        return VersionedTable(
            self.spark, f"{self.folder}/statuses/{name}", self.schema, self.key
        )

    def begin_with(self, deals_df: DataFrame) -> None:
        """Initialize deals and statuses from the full export. Safe to call again on restart."""
        self.deals.create(deals_df)
        refresh_accounts(self.deals, self.table, self.reporting, account_status)

    def store(self, batch_df: DataFrame, number: int) -> None:
        # Applying updates is idempotent, so the batch number is not needed to detect replays.
        self.deals.apply(batch_df)
        refresh_accounts(self.deals, self.table, self.reporting, account_status)
