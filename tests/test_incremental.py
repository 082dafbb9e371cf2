"""Tests that upserts and streaming jobs give the same result regardless of batching or restarts."""

import os
import random
import shutil
from collections.abc import Iterator
from datetime import date, datetime
from itertools import batched
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from renewcast import cli
from renewcast.jobs import updates
from renewcast.model.linear import LinearModel
from renewcast.queries import incremental
from renewcast.queries.common import load_periods
from renewcast.settings import ReportingConfig
from renewcast.sources.layouts import ACTIVITY
from renewcast.sources.storage import materialize
from renewcast.sources.tables import SCHEMAS, read_exports, read_table, table_path
from renewcast.sources.versioned import VersionedTable
from renewcast.streaming.accounts import AccountStatusJob
from renewcast.streaming.base import stream_table
from renewcast.streaming.files import ActivityFileLoader
from renewcast.streaming.funnel import FunnelCountsJob
from renewcast.streaming.scoring import ChurnScoringJob
from renewcast.streaming.usage import MonthlyUsageJob, PeriodUsageJob, UsageSessionsJob
from tests.awkward_tables import write_rows
from tests.support import (
    REPORTING,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    to_sorted_rows,
    rows_scanned,
    run_sql,
)
from tests.test_export_files import read_delivered_files, read_with_python


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Stream a table's rows to a job in random order over three micro-batches. Inject a failure
    after the second batch is written but before Spark commits it, then restart the job.
    """

    def run(job, folder: str, table: str):
        rows = pq.read_table(table_path(folder, table)).to_pylist()
        random.Random(7).shuffle(rows)
        source_dir = Path(table_path(str(tmp_path / "inbox"), table))
        source_dir.mkdir(parents=True)
        for index, batch_rows in enumerate(batched(rows, len(rows) // 3 + 1)):
            write_rows(source_dir / f"{index}.parquet", table, list(batch_rows))
        stream = stream_table(spark, str(source_dir.parent), table, files_per_batch=1)
        original_store = type(job).store

        def store_and_crash(self, batch_df, batch_number):
            original_store(self, batch_df, batch_number)
            if batch_number == 2:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(type(job), "store", store_and_crash)
            job.catch_up(stream)
        return job.catch_up(stream)

    return run


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


def test_monthly_usage_recovers_from_crash(spark, awkward, home, run_with_a_crash):
    result = run_with_a_crash(MonthlyUsageJob(spark, home), awkward, "activity")
    assert_matches_sql(result, "stream_activity_monthly", awkward)


def test_funnel_counts_recover_from_crash(spark, awkward, home, run_with_a_crash):
    result = run_with_a_crash(FunnelCountsJob(spark, home), awkward, "opportunities")
    assert_matches_sql(result, "stream_funnel_counts", awkward)


def test_usage_sessions_recover_from_crash(spark, awkward, home, run_with_a_crash):
    result = run_with_a_crash(
        UsageSessionsJob(spark, home, REPORTING), awkward, "activity"
    )
    assert_matches_sql(result, "stream_usage_spells", awkward)


def test_late_arriving_file_merges_two_sessions(spark, configure, home, tmp_path):
    configure({"spark.renewcast.asOf": "2023-06-15"})
    source_dir = Path(table_path(str(tmp_path), "activity"))
    source_dir.mkdir()

    def ingest_file(name: str, days: list[str], modified_at: datetime) -> list[tuple]:
        rows = [{"account_id": "a", "matched": day, "responses": "1"} for day in days]
        write_rows(source_dir / name, "activity", rows)
        os.utime(source_dir / name, (modified_at.timestamp(),) * 2)
        path_args = [
            "--tables",
            str(tmp_path),
            "--state",
            home,
            "--save",
            str(tmp_path / name),
        ]
        cli.main(["stream", "stream_usage_spells", "--as-of", "2021-06-01", *path_args])
        return to_sorted_rows(
            spark.read.parquet(str(tmp_path / name)).select("n_rows", "has_ended")
        )

    ninety_days_apart = ["2021-01-01", "2021-04-01"]
    assert ingest_file("first", ninety_days_apart, datetime(2021, 5, 1)) == [
        (1, False),
        (1, True),
    ]
    assert ingest_file("late", ["2021-02-01"], datetime(2021, 3, 1)) == [(3, False)]


def test_job_stays_active_with_processing_time_trigger(spark, awkward, home):
    job = FunnelCountsJob(spark, home)
    query = job.start(stream_table(spark, awkward, "opportunities"), every="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert_matches_sql(job.result(), "stream_funnel_counts", awkward)


def test_period_usage_recovers_from_crash(spark, awkward, home, run_with_a_crash):
    job = PeriodUsageJob(spark, home)
    job.begin_with(load_periods(spark, awkward))
    assert_matches_sql(
        run_with_a_crash(job, awkward, "activity"), "stream_period_activity", awkward
    )
    n_valid = len(run_sql("prepare_activity", awkward))
    assert (
        job.quarantine.read().count()
        == read_table(spark, awkward, "activity").count() - n_valid
    )


def test_account_status_recovers_from_crash(spark, awkward, home, run_with_a_crash):
    job = AccountStatusJob(spark, home, REPORTING)
    job.begin_with(read_table(spark, awkward, "deals"))
    run_with_a_crash(job, awkward, "deal_updates")
    job.begin_with(read_table(spark, awkward, "deals"))
    assert_matches_sql(job.result(), "stream_account_status", awkward)


def test_later_reporting_date_recomputes_status_of_unchanged_accounts(
    spark, tables, home
):
    def count_active(reporting: ReportingConfig) -> int:
        job = AccountStatusJob(spark, home, reporting)
        job.begin_with(read_table(spark, tables, "deals"))
        return job.result().filter("status = 'active'").count()

    assert (
        count_active(REPORTING) > count_active(ReportingConfig(date(2040, 1, 1))) == 0
    )


def test_churn_scoring_recovers_from_crash(spark, awkward, home, run_with_a_crash):
    deals, opportunities, _ = read_exports(spark, awkward)
    job = ChurnScoringJob(spark, home, history_before=date(2023, 1, 1))
    model = LinearModel.load(spark, table_path(awkward, "model_weights"))
    job.begin_with(deals, opportunities, REPORTING, model)
    assert_matches_sql(
        run_with_a_crash(job, awkward, "activity"), "stream_churn_scoring", awkward
    )


def simulate_deliveries(
    tables: str, folder: Path, table: str, *conditions
) -> Iterator[str]:
    """Copy the tables, writing ``table`` as one file per filter and yielding the folder after each."""
    for name in set(SCHEMAS) - {table}:
        shutil.copy(table_path(tables, name), folder)
    table_dir = Path(table_path(str(folder), table))
    rows = pq.read_table(table_path(tables, table))
    table_dir.mkdir()
    for index, condition in enumerate(conditions):
        assert len(rows.filter(condition)) > 0
        pq.write_table(rows.filter(condition), table_dir / f"{index}.parquet")
        yield str(folder)


def test_churn_scoring_includes_late_arriving_history(spark, tables, home, tmp_path):
    exported_at = pc.field("exported_at")
    is_late = (exported_at >= datetime(2022, 10, 1)) & (
        exported_at < datetime(2023, 1, 1)
    )
    is_recent = exported_at >= datetime(2023, 5, 1)
    for folder in simulate_deliveries(
        tables, tmp_path, "activity", ~is_late & ~is_recent, is_late, is_recent
    ):
        result = incremental.stream_churn_scoring(spark, folder, state=home)
    assert_matches_sql(result, "stream_churn_scoring", tables)
    assert sorted(path.name for path in Path(home).glob("*/ranges/*")) == [
        "0",
        "1",
        "2",
    ]


def test_upserts_resume_from_previous_run_state(spark, tables, home, tmp_path):
    deal_updates = pq.read_table(table_path(tables, "deal_updates"))
    for run_index, rows in enumerate([deal_updates[::2], deal_updates[1::2]]):
        folder = tmp_path / str(run_index)
        folder.mkdir()
        shutil.copy(table_path(tables, "deals"), folder)
        pq.write_table(rows, table_path(str(folder), "deal_updates"))
        periods = incremental.periods_incremental_refresh(
            spark, str(folder), state=home
        )
    expected = run_sql("periods_incremental_refresh", tables).drop_columns(
        "change_kind"
    )
    assert_same_rows(periods.drop("change_kind"), expected)
    assert_matches_sql(
        incremental.deal_upsert(spark, str(folder), state=home), "deal_upsert", tables
    )


def test_file_loader_deduplicates_by_content(spark, home, tmp_path, run_with_a_crash):
    folder = data_dir("sf0.01")
    contents = set(read_delivered_files(folder, ACTIVITY).values())
    expected = [
        tuple(r.values())
        for content in contents
        for r in read_with_python(content, ACTIVITY)
    ]
    assert_same_rows(incremental.stream_activity_files(spark, folder), expected)

    files = pq.read_table(table_path(folder, "export_files")).to_pylist()
    duplicates = [
        f | {"file_id": -f["file_id"], "file_name": f"copy of {f['file_name']}"}
        for f in files
    ]
    write_rows(tmp_path / "export_files.parquet", "export_files", files + duplicates)
    loaded_df = run_with_a_crash(
        ActivityFileLoader(spark, home), str(tmp_path), "export_files"
    )
    assert_same_rows(loaded_df, expected)


def test_upsert_handles_out_of_order_and_replayed_batches(spark, awkward, home):
    deal_updates = read_table(spark, awkward, "deal_updates")
    store = updates.DealStore(spark, home)
    store.create(read_table(spark, awkward, "deals"))
    oldest, middle, newest = updates.split_into_batches(deal_updates, 3)
    for batch_df in (newest, oldest, middle, oldest):
        store.apply(batch_df)
    assert_matches_sql(store.read(), "deal_upsert", awkward)
    assert store.table.changed_keys(after=3, through=4).isEmpty()
    assert_same_rows(
        store.quarantine.read(),
        deal_updates.filter(F.col("deal_id").isNull()).distinct(),
    )


def test_reassigning_deal_refreshes_only_old_and_new_accounts(spark, tables, home):
    deals = read_table(spark, tables, "deals")
    store = updates.DealStore(spark, home)
    periods = updates.get_period_table(spark, f"{home}/periods")
    store.create(deals)
    updates.refresh_accounts(store, periods, REPORTING)
    account_id, _, deal_id, *_ = to_sorted_rows(periods.read())[0]
    reassigned_df = deals.filter(F.col("deal_id") == deal_id).withColumn(
        "account_id", F.lit("new firm")
    )
    cdc_columns = (
        "1L AS update_id",
        "timestamp_ntz'2023-06-16' AS exported_at",
        "false AS is_deleted",
    )
    store.apply(reassigned_df.limit(1).selectExpr(*cdc_columns, "*"))
    for _ in range(2):
        updates.refresh_accounts(store, periods, REPORTING)
    assert periods.version() == 1
    assert_same_rows(
        periods.changed_keys(after=0, through=1), [(account_id,), ("new firm",)]
    )


def test_single_deal_refresh_avoids_full_table_scan(spark, home, monkeypatch):
    deals, deal_updates = (
        read_table(spark, data_dir("sf0.1"), table)
        for table in ("deals", "deal_updates")
    )
    store = updates.DealStore(spark, home)
    periods = updates.get_period_table(spark, f"{home}/periods")
    store.create(deals)
    updates.refresh_accounts(store, periods, REPORTING)
    update_df = materialize(
        deal_updates.join(periods.read(), "deal_id", "left_semi").limit(1), "update"
    )

    captured_reads = []
    original_read = VersionedTable.read

    def capture_read(*args, **kwargs):
        captured_reads.append(original_read(*args, **kwargs))
        return captured_reads[-1]

    monkeypatch.setattr(VersionedTable, "read", capture_read)
    store.apply(update_df)
    updates.refresh_accounts(store, periods, REPORTING)
    assert 0 < sum(map(rows_scanned, captured_reads)) < deals.count() / 10
    assert not periods.changed_keys(after=0, through=1).isEmpty()
