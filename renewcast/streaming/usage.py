"""Streaming jobs that maintain usage totals and sessions from the activity export."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import MEASURES, PERIOD_COLUMNS, PERIOD_KEY, PERIOD_SCHEMA
from renewcast.functions.dates import start_of_day, month_start, plus_days
from renewcast.operators.columns import union_by_name
from renewcast.plans.activity import (
    measure_sum_aggs,
    split_activity,
    typed_activity,
    aggregate_usage_by_timestamp,
    with_means,
)
from renewcast.plans.periods import TIMELINE
from renewcast.plans.usage import merge_sessions, build_partial_sessions
from renewcast.settings import ReportingConfig
from renewcast.sources.storage import materialize
from renewcast.sources.tables import SCHEMAS
from renewcast.sources.versioned import BatchLog, VersionedTable
from renewcast.streaming.base import UpsertJob

MEASURE_SCHEMA = ", ".join(f"{name} double" for name in MEASURES)


class MonthlyUsageJob(UpsertJob):
    """Aggregates usage by account and month, including a count of rows exported late.

    Months are never finalized, so each batch's totals are merged into the stored totals. A
    streaming aggregation would duplicate every month in the state store.
    """

    schema = f"account_id string, month_start date, n_rows bigint, n_late bigint, {MEASURE_SCHEMA}"
    key = ("account_id", "month_start")

    def store(self, batch_df: DataFrame, number: int) -> None:
        month_end = F.add_months("month_start", 1).cast("timestamp_ntz")
        totals_df = (
            typed_activity(batch_df)
            .dropna(subset=["account_id", "matched"])
            .withColumn("month_start", month_start(F.col("matched")))
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("exported_at") > month_end).alias("n_late"),
                *measure_sum_aggs(),
            )
        )
        count_aggs = (F.sum(name).alias(name) for name in ("n_rows", "n_late"))
        self.add(number, totals_df, [*count_aggs, *measure_sum_aggs()])

    def result(self) -> DataFrame:
        return with_means(self.table.read())


def _build_usage_aggregates(timestamp_column: str) -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.max(timestamp_column).alias("last_matched"),
        *measure_sum_aggs(),
    ]


def compute_usage_deltas(periods_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Aggregate a batch of usage for each affected period, returning ``n_rows``, ``last_matched``
    and the sum of each measure."""
    intervals_df = periods_df.select(*TIMELINE.span, "period_no")
    deltas_df = TIMELINE.roll_up(
        intervals_df,
        aggregate_usage_by_timestamp(batch_df),
        _build_usage_aggregates("at"),
        how="inner",
    )
    return deltas_df.drop("start_ts", "end_ts")


class PeriodUsageJob(UpsertJob):
    """Maintains usage features for fixed periods. Call :meth:`begin_with` before starting."""

    schema = (
        "account_id string, period_no int, n_rows bigint, last_matched timestamp_ntz, "
        + MEASURE_SCHEMA
    )
    key = PERIOD_KEY

    @property
    def quarantine(self) -> BatchLog:
        """The rows that failed to parse."""
        return self.log("quarantine", f"{SCHEMAS['activity']}, bad_column string")

    @property
    def periods(self) -> VersionedTable:
        """The periods table. Each batch reads only the periods for its own accounts."""
        return VersionedTable(
            self.spark, f"{self.folder}/periods", PERIOD_SCHEMA, self.key
        )

    def begin_with(self, periods_df: DataFrame) -> None:
        """Initialize the periods to aggregate usage by. Existing periods are kept on restart."""
        self.periods.create(periods_df.select(*PERIOD_COLUMNS))

    def store(self, batch_df: DataFrame, number: int) -> None:
        valid_df, invalid_df = split_activity(batch_df)
        self.quarantine.append(number, invalid_df)
        periods_df = self.periods.read(keys=valid_df.select("account_id"))
        self.add(
            number,
            compute_usage_deltas(periods_df, valid_df),
            _build_usage_aggregates("last_matched"),
        )

    def result(self) -> DataFrame:
        return with_means(self.table.read())


@dataclass(frozen=True)
class UsageSessionsJob(UpsertJob):
    """Sessionizes each account's case responses. A session ends after ``gap_days`` of inactivity.

    Spark's session windows require a watermark and do not split on a gap exactly equal to the
    threshold, so each batch is merged with the stored sessions for its accounts instead.
    """

    reporting: ReportingConfig
    gap_days: int = 90

    schema = (
        "account_id string, first_matched timestamp_ntz, last_matched timestamp_ntz, "
        "n_rows bigint, responses double"
    )
    key = ("account_id",)

    def store(self, batch_df: DataFrame, number: int) -> None:
        partial_sessions_df = materialize(
            build_partial_sessions(batch_df, self.gap_days), "pieces"
        )
        existing_df = self.table.read(keys=partial_sessions_df.select(*self.key))
        self.table.replace(
            number,
            merge_sessions(
                union_by_name([existing_df, partial_sessions_df]), self.gap_days
            ),
        )

    def result(self) -> DataFrame:
        has_ended = plus_days(F.col("last_matched"), self.gap_days) <= start_of_day(
            self.reporting.as_of
        )
        return self.table.read().withColumn("has_ended", has_ended)
