"""Incremental table updates: batch upserts and streams that process all available input.

Given a ``state`` folder, each query persists its tables there and resumes from them on the next
call. Streams then process only new files, and upserts apply only newer updates.
"""

from pyspark.sql import DataFrame, SparkSession

from renewcast.jobs import updates
from renewcast.model.linear import LinearModel
from renewcast.queries.common import load_periods, reporting
from renewcast.sources.storage import create_scratch_folder
from renewcast.sources.tables import read_exports, read_table, table_path
from renewcast.streaming.accounts import AccountStatusJob
from renewcast.streaming.base import stream_table
from renewcast.streaming.files import ActivityFileLoader
from renewcast.streaming.funnel import FunnelCountsJob
from renewcast.streaming.scoring import ChurnScoringJob
from renewcast.streaming.usage import MonthlyUsageJob, PeriodUsageJob, UsageSessionsJob


def _resolve_state_folder(spark: SparkSession, state: str) -> str:
    return state or create_scratch_folder(spark, "stream")


def _build_deal_store(
    spark: SparkSession, data_dir: str, state: str
) -> updates.DealStore:
    store = updates.DealStore(spark, _resolve_state_folder(spark, state))
    store.create(read_table(spark, data_dir, "deals"))
    return store


def deal_upsert(spark: SparkSession, data_dir: str, state: str = "") -> DataFrame:
    """Merge pending inserts, updates and deletes in batches and return the deals table."""
    store = _build_deal_store(spark, data_dir, state)
    for batch in updates.split_into_batches(
        read_table(spark, data_dir, "deal_updates"), count=2
    ):
        store.apply(batch)
    return store.read()


def periods_incremental_refresh(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Refresh the periods table, recomputing only the accounts affected by deal updates.

    Changing the reporting date also affects other accounts, so each date has its own table.
    """
    store = _build_deal_store(spark, data_dir, state)
    periods = updates.get_period_table(
        spark, f"{store.folder}/periods/{reporting(spark).as_of}"
    )
    updates.refresh_accounts(store, periods, reporting(spark))
    previous_df = periods.read()
    store.apply(read_table(spark, data_dir, "deal_updates"))
    updates.refresh_accounts(store, periods, reporting(spark))
    return updates.compare_periods(previous_df, periods.read())


def stream_activity_files(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Ingest usage files as they arrive, deduplicating by content regardless of file name."""
    job = ActivityFileLoader(spark, _resolve_state_folder(spark, state))
    return job.catch_up(stream_table(spark, data_dir, "export_files"))


def stream_activity_monthly(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally aggregate monthly usage per account, including arbitrarily late data."""
    job = MonthlyUsageJob(spark, _resolve_state_folder(spark, state))
    return job.catch_up(stream_table(spark, data_dir, "activity"))


def stream_period_activity(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally update the usage features of each membership period."""
    job = PeriodUsageJob(spark, _resolve_state_folder(spark, state))
    job.begin_with(load_periods(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "activity"))


def stream_usage_spells(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Sessionize each account's case responses to detect members who become inactive."""
    job = UsageSessionsJob(spark, _resolve_state_folder(spark, state), reporting(spark))
    return job.catch_up(stream_table(spark, data_dir, "activity"))


def stream_funnel_counts(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Incrementally count open and closed opportunities by month and funnel stage."""
    job = FunnelCountsJob(spark, _resolve_state_folder(spark, state))
    return job.catch_up(stream_table(spark, data_dir, "opportunities"))


def stream_account_status(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Maintain each account's latest period and status from the stream of deal updates."""
    job = AccountStatusJob(spark, _resolve_state_folder(spark, state), reporting(spark))
    job.begin_with(read_table(spark, data_dir, "deals"))
    return job.catch_up(stream_table(spark, data_dir, "deal_updates"))


def stream_churn_scoring(
    spark: SparkSession, data_dir: str, state: str = ""
) -> DataFrame:
    """Rescore open memberships as this year's usage arrives, with scaling fixed as of January 1.

    The reporting date defines open memberships and historical data, so each date has its own state.
    """
    as_of = reporting(spark).as_of
    deals, opportunities, _ = read_exports(spark, data_dir)
    model = LinearModel.load(spark, table_path(data_dir, "model_weights"))
    state_folder = f"{_resolve_state_folder(spark, state)}/{as_of}"
    job = ChurnScoringJob(
        spark, state_folder, history_before=as_of.replace(month=1, day=1)
    )
    job.begin_with(deals, opportunities, reporting(spark), model)
    return job.catch_up(stream_table(spark, data_dir, "activity"))
