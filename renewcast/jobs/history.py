"""Jobs that write per-account deal history and quarterly status snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.plans.deals import clean_deals, build_deal_history
from renewcast.plans.membership import build_quarterly_status_snapshots
from renewcast.settings import ReportingConfig
from renewcast.sources.storage import write_table


def write_deal_history(deals_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the deal history table. Rows are globally sorted by account and deal number, so
    a skewed account is spread across adjacent files instead of overloading one task."""
    return write_table(
        build_deal_history(deals_df).orderBy("account_id", "deal_no"), path
    )


def backfill_statuses(
    deals_df: DataFrame, reporting: ReportingConfig, path: str
) -> DataFrame:
    """Overwrite all quarterly snapshots through the reporting date, partitioned by ``as_of``."""
    statuses_df = build_quarterly_status_snapshots(clean_deals(deals_df), reporting)
    return write_table(
        statuses_df.hint("rebalance", F.col("as_of")), path, partition_by=["as_of"]
    )


def overwrite_snapshot(
    deals_df: DataFrame, as_of: date, path: str, grace_months: int = 3
) -> None:
    """Overwrite only the snapshot partition for ``as_of``, which must be a quarter start date."""
    if as_of.day != 1 or as_of.month not in (1, 4, 7, 10):
        raise ValueError(f"{as_of} is not the first day of a quarter")
    statuses_df = build_quarterly_status_snapshots(
        clean_deals(deals_df), ReportingConfig(as_of, grace_months)
    )
    snapshot_df = statuses_df.filter(F.col("as_of") == as_of.isoformat()).drop("as_of")
    write_table(snapshot_df, f"{path}/as_of={as_of}")
