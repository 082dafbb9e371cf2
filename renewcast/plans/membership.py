"""Membership reports over time. All reports take cleaned deals.

A deal covers its account from activation (inclusive) to term end (exclusive). Deals are
aggregated to one row per account and month or quarter before any window function runs, so the
number of months or quarters bounds the size of each window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.dates import (
    start_of_day,
    month_start,
    generate_month_starts,
    ceil_to_period_start,
    plus_months,
    quarter_label,
)
from renewcast.functions.membership import expiry_status
from renewcast.operators.joins import lookup_join
from renewcast.operators.ordered import nulls_last
from renewcast.operators.skew import detect_hot_keys
from renewcast.plans.deals import term_end_time
from renewcast.settings import ReportingConfig
from renewcast.sources.storage import materialize


def compute_cohort_retention(deals: DataFrame, reporting: ReportingConfig) -> DataFrame:
    """Compute the share of each quarterly signup cohort under contract at each past anniversary."""
    as_of = start_of_day(reporting.as_of)
    joined_at = F.col("joined")
    dated_deals = deals.dropna(subset="activated")
    terms = materialize(
        dated_deals.select("account_id", "activated", term_end_time().alias("due")),
        "covers",
    )
    accounts = terms.groupBy("account_id").agg(F.min("activated").alias("joined"))

    def explode_anniversaries(df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each row into its account's past anniversaries in the years of ``start`` to ``end``."""
        year_offsets = F.sequence(
            F.year(start) - F.year(joined_at), F.year(end) - F.year(joined_at)
        )
        return (
            df.filter(start <= end)
            .withColumns(
                {
                    "cohort": quarter_label(joined_at),
                    "years_since": F.explode(year_offsets),
                }
            )
            .withColumn(
                "anniversary", plus_months(joined_at, 12 * F.col("years_since"))
            )
            .filter((F.col("years_since") > 0) & (F.col("anniversary") <= as_of))
        )

    group_keys = ["cohort", "years_since"]
    eligible = explode_anniversaries(accounts, joined_at, as_of)
    account_terms = lookup_join(
        terms, accounts, ["account_id"], hot=detect_hot_keys(terms, "account_id")
    )
    candidates = explode_anniversaries(
        account_terms, F.col("activated"), F.least("due", as_of)
    )
    covered = candidates.filter("activated <= anniversary AND anniversary < due")
    retained = covered.groupBy(*group_keys).agg(
        F.count_distinct("account_id").alias("n_retained")
    )
    return (
        lookup_join(
            eligible.groupBy(*group_keys).agg(F.count("*").alias("n_accounts")),
            retained,
            group_keys,
        )
        .fillna({"n_retained": 0})
        .withColumn("retention", F.col("n_retained") / F.col("n_accounts"))
    )


def _build_membership_intervals(deals: DataFrame) -> DataFrame:
    """Merge each account's consecutive covered month starts into intervals from ``first``
    (inclusive) to ``gone`` (exclusive), numbered from 1 in ``spell_no``."""
    intervals = (
        deals.dropna(subset="activated")
        .groupBy(
            "account_id",
            ceil_to_period_start(F.col("activated"), "month").alias("first"),
        )
        .agg(ceil_to_period_start(F.max(term_end_time()), "month").alias("gone"))
        .filter("first < gone")
    )
    account_window = Window.partitionBy("account_id").orderBy("first")
    covered_until = F.max("gone").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.coalesce(F.col("first") > covered_until, F.lit(True))
    return (
        intervals.withColumn("opens_spell", is_new_interval)
        .withColumn("spell_no", F.count_if("opens_spell").over(account_window))
        .groupBy("account_id", "spell_no")
        .agg(F.min("first").alias("first"), F.max("gone").alias("gone"))
    )


def compute_monthly_membership(
    deals: DataFrame, reporting: ReportingConfig
) -> DataFrame:
    """Count total, new, returning and departed members per month through the reporting date."""
    entry_type = F.when(F.col("spell_no") == 1, "new").otherwise("returned")
    changes = _build_membership_intervals(deals).select(
        F.stack(F.lit(2), "first", entry_type, "gone", F.lit("left")).alias(
            "month", "move"
        )
    )
    change_counts = changes.groupBy("month", "move").agg(F.count("*").alias("n"))
    # Exploding each month's few rows across later months gives a running total and fills in gaps.
    report_months = generate_month_starts(
        F.col("month"), month_start(start_of_day(reporting.as_of))
    )
    change, n = F.col("move"), F.col("n")

    def count_changes(change_type: str) -> Column:
        is_match = (change == change_type) & (F.col("month") == F.col("month_start"))
        return F.sum(F.when(is_match, n).otherwise(0)).alias(f"n_{change_type}")

    return (
        change_counts.withColumn("month_start", F.explode(report_months))
        .groupBy("month_start")
        .agg(
            F.sum(F.when(change == "left", -n).otherwise(n)).alias("n_members"),
            *map(count_changes, ("new", "returned", "left")),
        )
    )


def build_quarterly_status_snapshots(
    deals: DataFrame, reporting: ReportingConfig
) -> DataFrame:
    """Snapshot each account's current deal and status at every quarter start (``as_of``) through
    the reporting date. Each snapshot uses only the deals activated by that time."""
    deal = F.struct(
        "deal_id", F.col("activated").alias("start_ts"), term_end_time().alias("end_ts")
    )
    sort_key = F.struct("activated", *nulls_last("deal_id"), "term_months")
    latest_deals = (
        deals.dropna(subset="activated")
        .groupBy(
            "account_id",
            ceil_to_period_start(F.col("activated"), "quarter").alias("since"),
        )
        .agg(F.max_by(deal, sort_key).alias("deal"))
    )
    superseded_at = F.lead("since").over(
        Window.partitionBy("account_id").orderBy("since")
    )
    valid_until = F.least(
        F.add_months(superseded_at, -3), month_start(start_of_day(reporting.as_of))
    )
    quarters = generate_month_starts(F.col("since"), F.col("until"), step=3)
    as_of = F.col("as_of").cast("timestamp_ntz")
    return (
        latest_deals.withColumn("until", valid_until)
        .select(F.explode(quarters).alias("as_of"), "account_id", "deal.*")
        .withColumn(
            "status", expiry_status(F.col("end_ts"), as_of, reporting.grace_months)
        )
    )
