"""Upsert nightly deal updates and incrementally refresh the tables derived from deals."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.catalog import PERIOD_KEY
from renewcast.operators.joins import lookup_join
from renewcast.operators.skew import detect_hot_keys
from renewcast.plans.deals import clean_deals, add_deal_sequence
from renewcast.plans.periods import build_periods_from_ordered_deals
from renewcast.session import run_concurrently
from renewcast.settings import ReportingConfig
from renewcast.sources.filesystem import temporary_scope
from renewcast.sources.layouts import DEALS
from renewcast.sources.storage import materialize
from renewcast.sources.tables import SCHEMAS
from renewcast.sources.versioned import VersionedTable

_CLEAN_SCHEMA = (
    "deal_id string, account_id string, activated timestamp_ntz, membership_type string, "
    "term_months int"
)
_PERIOD_SCHEMA = (
    "account_id string, period_no int, deal_id string, start_ts timestamp_ntz, "
    "end_ts timestamp_ntz, term_months int, term_band string, status string"
)


@dataclass(frozen=True)
class DealStore:
    """Versioned store of raw deals, maintained by batch upserts.

    Each updated deal records the update that wrote it, and deleted deals are kept as tombstones.
    Late, out-of-order or replayed batches therefore converge to the same table state.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> VersionedTable:
        """The raw deals table, including tombstones and update metadata."""
        path = f"{self.folder}/deals"
        return VersionedTable(self.spark, path, SCHEMAS["deal_updates"], ["deal_id"])

    @property
    def by_account(self) -> VersionedTable:
        """The cleaned deals, keyed by account and deal. Cleaning a deal depends only on rows with
        the same ID, so this table can be updated incrementally without reading other deals.
        """
        path = f"{self.folder}/by_account"
        return VersionedTable(
            self.spark, path, _CLEAN_SCHEMA, ["account_id", "deal_id"]
        )

    @property
    def quarantine(self) -> VersionedTable:
        """The quarantine table for updates with a null ``deal_id``."""
        path = f"{self.folder}/quarantine"
        return VersionedTable(self.spark, path, SCHEMAS["deal_updates"], ["update_id"])

    def create(self, deals_df: DataFrame) -> None:
        """Initialize the store from a full export. No-op if it already exists."""
        self.table.create(
            deals_df.select(*DEALS.columns, F.lit(False).alias("is_deleted"))
        )

    def read(
        self, version: int | None = None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Read non-deleted deals at a version (default: latest), optionally filtered by ``ids``."""
        return (
            self.table.read(version, ids)
            .filter("NOT is_deleted")
            .selectExpr(*DEALS.columns)
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert a batch, keeping each deal's latest row by ``exported_at``, then ``update_id``."""
        null_key_df = updates_df.filter(F.col("deal_id").isNull()).distinct()
        run_concurrently(
            self.spark,
            partial(
                self.quarantine.replace,
                (self.quarantine.version() or 0) + 1,
                null_key_df,
            ),
            partial(self._merge, updates_df.dropna(subset="deal_id")),
        )

    def update_accounts(self, target_version: int) -> None:
        """Refresh :attr:`by_account` to ``target_version``, reading only the changed deals."""
        current_version = self.by_account.version()
        if current_version is None:
            self.by_account.create(
                clean_deals(self.read(target_version)), target_version
            )
        elif current_version < target_version:
            changed_keys_df = self.table.changed_keys(current_version, target_version)
            changed_deals_df = materialize(
                self.read(target_version, changed_keys_df), "changed-deals"
            )
            self.by_account.replace(
                target_version,
                clean_deals(changed_deals_df),
                keys=self.read(current_version, changed_keys_df),
            )

    def _merge(self, updates_df: DataFrame) -> None:
        sequence_key = F.struct("exported_at", "update_id")
        latest_update = F.max_by(
            F.struct(*updates_df.drop("deal_id").columns), sequence_key
        ).alias("winner")
        latest_df = (
            updates_df.groupBy("deal_id")
            .agg(latest_update)
            .select("deal_id", "winner.*")
        )
        existing_df = self.table.read(keys=updates_df.select("deal_id"))
        applied_df = existing_df.filter("update_id IS NOT NULL").select(
            "deal_id", sequence_key.alias("applied")
        )
        is_newer = F.col("applied").isNull() | (sequence_key > F.col("applied"))
        upserts_df = (
            lookup_join(latest_df, applied_df, ["deal_id"])
            .filter(is_newer)
            .drop("applied")
        )
        self.table.replace((self.table.version() or 0) + 1, upserts_df)


@temporary_scope()
def refresh_accounts(
    store: DealStore,
    derived: VersionedTable,
    reporting: ReportingConfig,
    summarise: Callable[[DataFrame], DataFrame] = lambda periods_df: periods_df,
) -> None:
    """Refresh an account-keyed table derived by applying ``summarise`` to membership periods.

    The first call computes all accounts; later calls recompute only those that have changed.
    The table's version matches its source deals version. Use the same ``reporting`` on every call.
    """
    current_version = derived.version()
    target_version = store.table.version()
    if current_version == target_version:
        return
    store.update_accounts(target_version)

    def build_summary(clean_deals_df: DataFrame) -> DataFrame:
        ordered_df = add_deal_sequence(
            clean_deals_df, detect_hot_keys(clean_deals_df, "account_id")
        )
        return summarise(build_periods_from_ordered_deals(ordered_df, reporting))

    if current_version is None:
        derived.create(
            build_summary(store.by_account.read(target_version)), target_version
        )
        return
    changed_keys_df = store.by_account.changed_keys(current_version, target_version)
    changed_accounts_df = changed_keys_df.select("account_id").dropna().distinct()
    account_deals_df = materialize(
        store.by_account.read(target_version, changed_accounts_df), "deals"
    )
    derived.replace(
        target_version, build_summary(account_deals_df), changed_accounts_df
    )


def get_period_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the membership periods table, to be maintained by :func:`refresh_accounts`."""
    return VersionedTable(spark, path, _PERIOD_SCHEMA, ["account_id"])


def compare_periods(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return ``after_df`` with a ``change_kind`` column: ``added``, ``changed`` or ``same``."""
    values = F.struct(*after_df.drop(*PERIOD_KEY).columns)
    old_values = F.col("earlier")
    change_kind = (
        F.when(old_values.isNull(), "added")
        .when(old_values == values, "same")
        .otherwise("changed")
    )
    old_values_df = before_df.select(*PERIOD_KEY, values.alias("earlier"))
    joined_df = after_df.join(old_values_df, list(PERIOD_KEY), "left")
    return joined_df.select(*after_df.columns, change_kind.alias("change_kind"))


def split_into_batches(updates_df: DataFrame, count: int) -> list[DataFrame]:
    """Split a backlog of updates into ``count`` batches with equal-width export date ranges."""
    export_day = F.unix_date(F.col("exported_at").cast("date"))
    min_day, max_day = updates_df.agg(F.min(export_day), F.max(export_day)).first()
    if min_day is None:
        return []
    bucket = F.width_bucket(export_day, F.lit(min_day), F.lit(max_day + 1), count)
    return [updates_df.filter(bucket == batch_no) for batch_no in range(1, count + 1)]
