"""Join events to membership periods and report unmatched periods and events."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import PERIOD_COLUMNS, PERIOD_KEY
from renewcast.functions.cells import parse_date
from renewcast.operators.columns import union_by_name
from renewcast.operators.joins import lookup_join
from renewcast.operators.skew import detect_hot_keys
from renewcast.plans.activity import typed_activity, aggregate_usage_by_timestamp
from renewcast.plans.opportunities import (
    count_by_category,
    get_closed_opportunities,
    is_closed_opportunity,
    get_usable_opportunities,
    add_dropoff_stage,
)
from renewcast.plans.periods import TIMELINE, build_membership_periods
from renewcast.session import run_concurrently
from renewcast.settings import ReportingConfig
from renewcast.sources.storage import materialize


def _materialize_join_inputs(
    periods: DataFrame, events: DataFrame, time_col: str
) -> list[DataFrame]:
    """Materialize both sides of an interval join, since it reads them repeatedly."""
    return run_concurrently(
        periods.sparkSession,
        partial(materialize, periods.select(*PERIOD_COLUMNS), "periods"),
        partial(materialize, events.dropna(subset=["account_id", time_col]), "events"),
    )


def _join_events_to_periods(
    periods: DataFrame, events: DataFrame, time_col: str, how: str
) -> DataFrame:
    joined = replace(TIMELINE, time=time_col).join(
        *_materialize_join_inputs(periods, events, time_col), how
    )
    return joined.selectExpr(*PERIOD_COLUMNS, *events.drop("account_id").columns)


def join_opportunities_to_periods(
    periods: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Left join each period to the closed opportunities created during it."""
    events = add_dropoff_stage(get_usable_opportunities(opportunities)).select(
        "account_id", "opportunity_id", "created", "lead_source", "dropoff_stage"
    )
    on_boundary = F.col("created").isin(F.col("start_ts"), F.col("end_ts"))
    return _join_events_to_periods(periods, events, "created", "left").withColumn(
        "on_boundary", on_boundary
    )


def join_sales_counts_to_periods(
    periods: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Inner join periods to the category counts of closed opportunities at each creation time."""
    counts = count_by_category(get_usable_opportunities(opportunities))
    return _join_events_to_periods(periods, counts, "created", "inner")


def join_activity_to_periods(periods: DataFrame, activity: DataFrame) -> DataFrame:
    """Join each valid usage row to the period intervals containing it. Periods with identical
    dates are collapsed and counted in ``n_periods``, so a row appears at most three times.
    """
    usage = typed_activity(activity)
    joined = replace(TIMELINE, time="matched").join_spans(
        *_materialize_join_inputs(periods, usage, "matched")
    )
    span_cols = (*TIMELINE.span, "n_periods", "first_period_no", "last_period_no")
    return joined.selectExpr(*span_cols, *usage.drop("account_id").columns)


def count_events_relative_to_periods(
    periods: DataFrame, opportunities: DataFrame, activity: DataFrame
) -> DataFrame:
    """Count the account's events before, within and after each period, by event kind."""
    events_by_kind = {
        "opportunity": get_closed_opportunities(opportunities).withColumnRenamed(
            "created", "at"
        ),
        "activity": typed_activity(activity).withColumnRenamed("matched", "at"),
    }
    series_key = F.struct("account_id", "event_kind").alias("series")
    events = union_by_name(
        df.dropna(subset="account_id")
        .withColumn("event_kind", F.lit(kind))
        .select(series_key, "at")
        for kind, df in events_by_kind.items()
    )
    exploded_periods = periods.withColumn(
        "event_kind", F.explode(F.lit(list(events_by_kind)))
    )
    # Detect hot accounts from the raw IDs to avoid parsing any columns.
    account_ids = opportunities.select("account_id").union(
        activity.select("account_id")
    )
    salt_count = detect_hot_keys(
        account_ids.select(F.struct("account_id").alias("series")), "series.account_id"
    )
    spans = exploded_periods.select(series_key, "period_no", "start_ts", "end_ts")
    counts = (
        replace(TIMELINE, key="series")
        .count_around(spans, events, salt_count)
        .select("*", "series.*")
    )
    return counts.select(
        *PERIOD_KEY, "event_kind", "n_before", "n_within", "n_after", "n_undated"
    )


def find_unscored_periods(
    deals: DataFrame, opportunities: DataFrame, reporting: ReportingConfig
) -> DataFrame:
    """Return periods excluded from the features for lacking a usable opportunity, with a reason."""
    is_closed = is_closed_opportunity()
    opportunity_counts = opportunities.groupBy("account_id").agg(
        F.count("*").alias("n_raw"),
        F.count_if(is_closed).alias("n_closed"),
        F.count_if(is_closed & parse_date(F.col("created")).isNotNull()).alias(
            "n_usable"
        ),
    )
    reason = (
        F.when(F.col("n_raw") == 0, "no opportunity")
        .when(F.col("n_closed") == 0, "none closed")
        .otherwise("none dated")
    )
    periods = build_membership_periods(deals, reporting)
    return (
        lookup_join(
            periods,
            opportunity_counts,
            ["account_id"],
            hot=detect_hot_keys(deals, "account_id"),
        )
        .fillna(0, subset=["n_raw", "n_usable"])
        .filter(F.col("n_usable") == 0)
        .select(*PERIOD_COLUMNS, reason.alias("reason"), "n_raw")
    )


def find_unmatched_activity(periods: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate valid usage that matches no period, by account and ``reason``."""
    periods = materialize(periods.select(*TIMELINE.span, "period_no"), "periods")
    membership_bounds = periods.groupBy("account_id").agg(
        F.min("start_ts").alias("first_start"), F.max("end_ts").alias("last_end")
    )
    event_time = F.col("at")
    reason = (
        F.when(F.col("account_id").isNull(), "no account")
        .when(event_time.isNull(), "no date")
        .when(F.col("first_start").isNull(), "no period")
        .when(event_time < F.col("first_start"), "before first")
        .when(event_time > F.col("last_end"), "after last")
        .otherwise("between")
    )
    salt_count = detect_hot_keys(activity, "account_id")
    unmatched = union_by_name(
        TIMELINE.outside(aggregate_usage_by_timestamp(usage), spans, small_keys)
        for usage, spans, small_keys in TIMELINE.by_key_size(
            typed_activity(activity), periods, salt_count
        )
    )
    # Prune columns first: a salted lookup hashes every column, which would shuffle all measures.
    pruned = unmatched.select("account_id", "at", "n_rows", "cases_matched")
    return (
        lookup_join(pruned, membership_bounds, ["account_id"], hot=salt_count)
        .groupBy("account_id", reason.alias("reason"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("cases_matched").alias("cases_matched"),
            F.min(event_time).alias("first_matched"),
            F.max(event_time).alias("last_matched"),
        )
    )
