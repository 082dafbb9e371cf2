"""Build membership period features from contract terms, sales opportunities and usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from renewcast.catalog import (
    MEASURES,
    PERIOD_COLUMNS,
    PERIOD_KEY,
    SALES_COLUMNS,
    TERM_COLUMNS,
)
from renewcast.functions.dates import start_of_day, plus_days
from renewcast.operators.columns import union_by_name
from renewcast.plans.activity import (
    USAGE_COLUMNS,
    typed_activity,
    build_usage_events,
    with_means,
)
from renewcast.plans.opportunities import count_by_category, get_usable_opportunities
from renewcast.plans.periods import TIMELINE, build_membership_periods
from renewcast.session import run_concurrently
from renewcast.settings import FeatureRules, ReportingConfig
from renewcast.sources.storage import materialize
from renewcast.sources.tables import Exports

LEAD_DAYS = 90


def aggregate_sales_events(opportunities: DataFrame) -> DataFrame:
    """Count usable opportunities per account and creation time (``at``) into a ``sales`` struct."""
    count_columns = ", ".join(SALES_COLUMNS)
    return count_by_category(get_usable_opportunities(opportunities)).selectExpr(
        "account_id",
        "created AS at",
        f"struct(1 AS n_sales_times, {count_columns}) AS sales",
    )


def _aggregate_usage_events(activity: DataFrame, rules: FeatureRules) -> DataFrame:
    events = build_usage_events(activity, rules.activity).dropna(
        subset=["account_id", "at"]
    )
    return events.selectExpr(
        "account_id", "at", f"struct(n_rows, {', '.join(MEASURES)}) AS usage"
    )


def _add_period_totals(
    periods: DataFrame, event_dfs: Sequence[DataFrame], rules: FeatureRules
) -> DataFrame:
    """Add the sum of each event metric to each period, defaulting to 0 when there are no events.

    Sales and usage are unioned into one timeline. Each event type's metrics are packed in a struct,
    so a usage row carries one null field instead of thirty null sales columns.
    """
    events = union_by_name(event_dfs)
    sum_exprs = [
        F.expr(f"sum({field.name}.{name}) AS {name}")
        for field in events.schema
        if isinstance(field.dataType, StructType)
        for name in field.dataType.names
    ]
    return TIMELINE.roll_up(periods, events, sum_exprs, rules.include_end).fillna(0)


def select_feature_periods(
    deals: DataFrame,
    usable_opportunities: DataFrame,
    reporting: ReportingConfig,
    rules: FeatureRules,
) -> DataFrame:
    """Select the periods to build features for, by default only for accounts with a usable opportunity."""
    accounts = (
        usable_opportunities.select("account_id").distinct()
        if rules.require_opportunity
        else None
    )
    return build_membership_periods(deals, reporting, accounts)


def _build_term_expressions(rules: FeatureRules) -> list[str]:
    value_expr = "1L" if rules.term_as_flag else "n_sales_times"
    return [
        f"if(term_band = '{band}', {value_expr}, 0) AS {name}"
        for name, band in TERM_COLUMNS.items()
    ]


def build_sales_features(
    deals: DataFrame,
    opportunities: DataFrame,
    reporting: ReportingConfig,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Build each period's term columns and opportunity counts by lead source and funnel stage."""
    periods = select_feature_periods(
        deals, get_usable_opportunities(opportunities), reporting, rules
    )
    totals = _add_period_totals(periods, [aggregate_sales_events(opportunities)], rules)
    return totals.selectExpr(
        *PERIOD_COLUMNS, *_build_term_expressions(rules), *SALES_COLUMNS
    )


def build_usage_features(
    periods: DataFrame, activity: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Compute the usage row count and the sum or mean of each measure per period."""
    totals = _add_period_totals(
        periods, [_aggregate_usage_events(activity, rules)], rules
    )
    return with_means(totals).selectExpr(*PERIOD_COLUMNS, "n_rows", *MEASURES)


def _aggregate_numeric_features(
    periods: DataFrame,
    period_exprs: Sequence[str],
    sales: DataFrame,
    activity: DataFrame,
    rules: FeatureRules,
) -> DataFrame:
    totals = _add_period_totals(
        periods, [sales, _aggregate_usage_events(activity, rules)], rules
    )
    feature_exprs = (*_build_term_expressions(rules), *SALES_COLUMNS, *MEASURES)
    return totals.selectExpr(*period_exprs, *feature_exprs, "n_rows")


def build_period_features(
    periods: DataFrame, sales: DataFrame, activity: DataFrame, rules: FeatureRules
) -> DataFrame:
    """Build all numeric features per period from :func:`aggregate_sales_events` and raw or typed usage."""
    totals = _aggregate_numeric_features(
        periods, PERIOD_COLUMNS, sales, activity, rules
    )
    return with_means(totals).drop("n_rows")


def feature_table(
    exports: Exports, reporting: ReportingConfig, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Return one row per period with all numeric features, unscaled and non-null."""
    deals, opportunities, activity = exports
    periods = select_feature_periods(
        deals, get_usable_opportunities(opportunities), reporting, rules
    )
    return build_period_features(
        periods, aggregate_sales_events(opportunities), activity, rules
    )


def early_warning_features(
    exports: Exports, reporting: ReportingConfig, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Build features for all periods from events before ``cutoff_ts`` (``lead_days`` before the
    period end, capped at the reporting date) to prevent target leakage from the renewal sale.
    """
    periods = build_membership_periods(exports.deals, reporting)
    sales = aggregate_sales_events(exports.opportunities)
    return _build_early_features(periods, sales, exports.activity, reporting, lead_days)


def _build_early_features(
    periods: DataFrame,
    sales: DataFrame,
    activity: DataFrame,
    reporting: ReportingConfig,
    lead_days: int,
) -> DataFrame:
    cutoff = F.least(
        plus_days(F.col("end_ts"), -lead_days), start_of_day(reporting.as_of)
    )
    totals = _aggregate_numeric_features(
        periods.withColumns({"full_end_ts": F.col("end_ts"), "end_ts": cutoff}),
        [
            *PERIOD_KEY,
            "start_ts",
            "full_end_ts AS end_ts",
            "status",
            "end_ts AS cutoff_ts",
        ],
        sales,
        activity,
        FeatureRules(include_end=False, term_as_flag=True),
    )
    return with_means(totals).drop("n_rows")


def build_full_and_early_features(
    exports: Exports, reporting: ReportingConfig, lead_days: int = LEAD_DAYS
) -> list[DataFrame]:
    """Build the :func:`feature_table` and :func:`early_warning_features` for the same periods.

    Both results are materialized for reuse, and each export is parsed only once.
    """
    spark = exports.deals.sparkSession
    rules = FeatureRules()

    def materialize_sales_and_periods() -> tuple[DataFrame, DataFrame]:
        sales = materialize(aggregate_sales_events(exports.opportunities), "sales")
        periods = select_feature_periods(exports.deals, sales, reporting, rules)
        return sales, materialize(periods, "periods")

    def materialize_usage() -> DataFrame:
        return materialize(
            typed_activity(exports.activity).select(*USAGE_COLUMNS), "usage"
        )

    usage, (sales, periods) = run_concurrently(
        spark, materialize_usage, materialize_sales_and_periods
    )
    return run_concurrently(
        spark,
        lambda: materialize(
            build_period_features(periods, sales, usage, rules), "features"
        ),
        lambda: materialize(
            _build_early_features(periods, sales, usage, reporting, lead_days), "early"
        ),
    )
