"""Renewal rates by term, practice area and lead source, and transitions between deal types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast import catalog
from renewcast.functions.dates import quarter_label
from renewcast.operators.joins import lookup_join
from renewcast.plans.deals import (
    AREA_COLUMNS,
    get_accepted_deals,
    area_type,
    get_ordered_deals,
)
from renewcast.plans.opportunities import get_usable_opportunities
from renewcast.plans.periods import TIMELINE


def _build_outcome_counts() -> list[Column]:
    status = F.col("status")
    return [
        F.count("*").alias("n_periods"),
        F.count_if(status == catalog.STATUS_RENEWED).alias("n_renewed"),
        F.count_if(status == catalog.STATUS_CHURNED).alias("n_churned"),
    ]


def _sum_outcome_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_periods", "n_renewed", "n_churned")]


def _add_renewal_rate(outcome_counts: DataFrame) -> DataFrame:
    """Add ``renewal_rate``: renewals divided by known outcomes, or null if there are none."""
    return outcome_counts.selectExpr(
        "*", "try_divide(n_renewed, n_renewed + n_churned) AS renewal_rate"
    )


def compute_rate_by_term(periods: DataFrame) -> DataFrame:
    """Compute outcome counts and renewal rates by term band and period end quarter."""
    status = F.col("status")
    end_quarter = quarter_label(F.col("end_ts")).alias("end_quarter")
    return _add_renewal_rate(
        periods.groupBy(end_quarter, "term_band").agg(
            *_build_outcome_counts(),
            F.count_if(status == catalog.STATUS_IN_GRACE).alias("n_in_grace"),
            F.count_if(status == catalog.STATUS_ACTIVE).alias("n_active"),
        )
    )


def compute_rate_by_practice_area(periods: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute renewal rates by practice area. A period counts toward every area listed on its
    account's accepted deals, or toward a null area if none is listed."""
    area = F.explode_outer(F.array_compact(F.array(*AREA_COLUMNS))).alias("area")
    areas = get_accepted_deals(deals).select("account_id", area).distinct()
    area_counts = areas.groupBy("account_id").agg(F.count("area").alias("n_areas"))
    accounts = (
        periods.groupBy("account_id")
        .agg(*_build_outcome_counts())
        .join(area_counts, "account_id")
    )
    return _add_renewal_rate(
        lookup_join(areas, accounts, ["account_id"], "inner")
        .filter(F.col("area").isNotNull() | (F.col("n_areas") == 0))
        .groupBy("area", area_type(F.col("n_areas")).alias("area_type"))
        .agg(F.count("*").alias("n_accounts"), *_sum_outcome_counts())
    )


def compute_rate_by_lead_source(
    periods: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Compute renewal rates by lead source, attributing each period to the latest won opportunity
    created at or before its start."""
    sales = (
        get_usable_opportunities(opportunities)
        .filter(F.col("stage") == catalog.STAGE_WON)
        .groupBy("account_id", F.col("created").alias("at"))
        .agg(F.min("lead_source").alias("lead_source"))
    )
    period_starts = periods.groupBy("account_id", F.col("start_ts").alias("at")).agg(
        *_build_outcome_counts()
    )
    attributed = TIMELINE.as_of(period_starts, sales, "lead_source")
    return _add_renewal_rate(
        attributed.groupBy("lead_source").agg(*_sum_outcome_counts())
    )


def count_deal_transitions(deals: DataFrame) -> DataFrame:
    """Count transitions between consecutive deal types and summarize the change in term length."""
    term_change = F.col("next_term_months") - F.col("term_months")
    n_transitions = F.count("*")
    # The window runs after aggregation, so each partition has only one row per to_type.
    from_type_total = F.sum(n_transitions).over(Window.partitionBy("from_type"))
    return (
        get_ordered_deals(deals)
        .dropna(subset="activated")
        .withColumnsRenamed({"membership_type": "from_type", "next_type": "to_type"})
        .groupBy("from_type", "to_type")
        .agg(
            n_transitions.alias("n_transitions"),
            (n_transitions / from_type_total).alias("share"),
            F.count_if(term_change > 0).alias("n_longer"),
            F.count_if(term_change < 0).alias("n_shorter"),
            F.avg(term_change).alias("mean_term_change"),
        )
    )
