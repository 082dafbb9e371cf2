"""Member usage reports. All reports take the raw usage export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.catalog import MEASURES
from renewcast.functions.cells import parse_date
from renewcast.functions.dates import (
    SECONDS_PER_DAY,
    month_start,
    plus_days,
    seconds_between,
)
from renewcast.operators.columns import union_by_name, with_columns_computed_once
from renewcast.operators.joins import lookup_join
from renewcast.operators.quantiles import compute_exact_quantiles
from renewcast.operators.skew import detect_hot_keys
from renewcast.plans.activity import typed_activity, aggregate_usage_by_timestamp
from renewcast.plans.periods import TIMELINE, get_labelled_periods
from renewcast.sources.storage import materialize

# 2^14 buckets give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def usage_before_expiry(
    periods: DataFrame,
    activity: DataFrame,
    max_windows: int = 12,
    window_days: int = 30,
) -> DataFrame:
    """Aggregate usage for renewed and churned periods in windows counted back from the period end.

    Window 1 ends at the period end. A period contributes only to windows that it fully contains.
    """

    def count_windows_to_end(time_column: str) -> Column:
        seconds = seconds_between(F.col(time_column), F.col("end_ts"))
        return F.floor(seconds / (window_days * SECONDS_PER_DAY)).cast("int")

    n_windows = F.least(count_windows_to_end("start_ts"), F.lit(max_windows)).alias(
        "n_windows"
    )
    labelled = get_labelled_periods(periods).select(*TIMELINE.span, "label", n_windows)
    # Trim each period to its full windows so that a timestamp comparison selects the relevant usage.
    lookback_start = F.col("end_ts") - F.make_dt_interval(
        F.col("n_windows") * window_days
    )
    eligible = materialize(
        labelled.filter("n_windows > 0").withColumn("start_ts", lookback_start),
        "periods",
    )
    group_keys = ["label", "window_no"]
    period_counts = (
        eligible.withColumn("window_no", F.explode(F.sequence(F.lit(1), "n_windows")))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_periods"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("cases_matched", "responses")]

    def aggregate_by_window(
        usage: DataFrame, intervals: DataFrame, small_keys: bool
    ) -> DataFrame:
        return (
            TIMELINE.inside(
                aggregate_usage_by_timestamp(usage),
                intervals,
                small_keys,
                columns=["label"],
            )
            .filter("at > start_ts")
            .withColumn("window_no", count_windows_to_end("at") + 1)
            .groupBy(*TIMELINE.span, *group_keys)
            .agg(*sum_exprs)
        )

    hot_keys = detect_hot_keys(activity, "account_id")
    splits = TIMELINE.by_key_size(typed_activity(activity), eligible, hot_keys)
    usage_totals = (
        union_by_name(aggregate_by_window(*split) for split in splits)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_used"), *sum_exprs)
    )
    return (
        lookup_join(period_counts, usage_totals, group_keys)
        .fillna(0)
        .selectExpr(
            *group_keys,
            "n_periods",
            "n_periods - n_used AS n_silent",
            "cases_matched / n_periods AS cases_per_period",
            "responses / n_periods AS responses_per_period",
        )
    )


def build_partial_sessions(activity: DataFrame, gap_days: int) -> DataFrame:
    """Pre-aggregate rows with responses into one partial session per account and ``gap_days`` bucket.

    Rows in a bucket are less than ``gap_days`` apart, so they always belong to the same session.
    """
    events = typed_activity(activity).dropna(subset=["account_id", "matched"])
    time_bucket = F.floor(F.unix_date(F.col("matched").cast("date")) / gap_days).alias(
        "stretch"
    )
    return (
        events.filter(F.col("responses") > 0)
        .groupBy("account_id", time_bucket)
        .agg(
            F.min("matched").alias("first_matched"),
            F.max("matched").alias("last_matched"),
            F.count("*").alias("n_rows"),
            F.sum("responses").alias("responses"),
        )
        .drop("stretch")
    )


def merge_sessions(sessions: DataFrame, gap_days: int) -> DataFrame:
    """Merge each account's partial and existing sessions that are less than ``gap_days`` apart."""
    account_window = Window.partitionBy("account_id").orderBy("first_matched")
    last_seen = F.max("last_matched").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap", F.col("first_matched") >= plus_days(last_seen, gap_days)
        )
        .withColumn("spell_no", F.count_if("after_gap").over(account_window))
        .groupBy("account_id", "spell_no")
        .agg(
            F.min("first_matched").alias("first_matched"),
            F.max("last_matched").alias("last_matched"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("responses").alias("responses"),
        )
        .drop("spell_no")
    )


def compute_yearly_quantiles(
    activity: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute yearly percentiles of each measure without interpolation.

    Results are exact because they are derived from value counts. Measures have low cardinality, so
    the counts are smaller than quantile sketches, and no task has to merge a whole year's sketches.
    """
    group_keys = ["matched_year", "measure"]
    events = typed_activity(activity).dropna(subset="matched")
    unpivoted = events.withColumn("matched_year", F.year("matched")).unpivot(
        "matched_year", list(MEASURES), "measure", "value"
    )
    probabilities = {str(percentile): percentile / 100 for percentile in percentiles}
    return (
        compute_exact_quantiles(
            unpivoted, group_keys, "value", probabilities, interpolate=False
        )
        .unpivot([*group_keys, "n_values"], None, "percent", "estimate")
        .selectExpr(
            *group_keys, "int(percent) AS percent", "estimate", "n_values AS n_rows"
        )
    )


def estimate_active_accounts(activity: DataFrame) -> DataFrame:
    """Estimate distinct accounts and logins per month, per year and overall (``all``).

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    events = with_columns_computed_once(
        activity, {"matched": parse_date(F.col("matched"))}
    )
    login_hash = F.when(
        F.col("login_name").isNotNull(), F.xxhash64("account_id", "login_name")
    )
    sketch_keys = {"n_accounts": F.xxhash64("account_id"), "n_logins": login_hash}
    monthly_sketches = (
        events.dropna(subset=["account_id", "matched"])
        .groupBy(month_start(F.col("matched")).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    date_str = F.col("month").cast("string")
    rollup_keys = F.array(date_str.substr(1, 7), date_str.substr(1, 4), F.lit("all"))
    return (
        monthly_sketches.withColumn("span", F.explode(rollup_keys))
        .groupBy("span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )
