"""Validate and aggregate the usage export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from renewcast.catalog import AVERAGED_MEASURES, MEASURES
from renewcast.functions.cells import parse_date, read_number, read_stripped_number
from renewcast.operators.columns import with_columns_computed_once
from renewcast.operators.skew import detect_hot_keys
from renewcast.settings import ActivityRules
from renewcast.sources.storage import materialize

# Usage columns required to build the features.
USAGE_COLUMNS = ("account_id", "matched", *MEASURES)


def _typed_col(name: str) -> Column:
    return F.col(f"typed_{name}")


def _with_typed_cells(activity: DataFrame, rules: ActivityRules) -> DataFrame:
    """Add parsed ``typed_*`` date and measure columns. A parsed measure is null only if invalid."""
    parse_measure = read_stripped_number if rules.strip_punctuation else read_number
    typed_exprs = {"matched": parse_date(F.col("matched"))}
    for name in MEASURES:
        raw_value = F.col(name)
        typed_exprs[name] = F.when(raw_value.isNull(), 0.0).otherwise(
            parse_measure(raw_value)
        )
    return with_columns_computed_once(
        activity, {f"typed_{name}": expr for name, expr in typed_exprs.items()}
    )


def _first_invalid_column() -> Column:
    invalid_col = F.when(
        F.col("matched").isNotNull() & _typed_col("matched").isNull(), "matched"
    )
    for name in MEASURES:
        invalid_col = invalid_col.when(_typed_col(name).isNull(), name)
    return invalid_col


def checked_activity(
    activity: DataFrame, rules: ActivityRules = ActivityRules()
) -> DataFrame:
    """Parse and validate all usage rows. Null measures become 0 and null dates stay null.

    For invalid rows, ``bad_column`` names the first unparseable column and ``raw`` holds the
    original values as strings. ``raw`` is an array rather than a struct so that valid rows store a
    single null instead of one per column.
    """
    invalid_col = _first_invalid_column()
    typed_cols = ("matched", *MEASURES)
    flagged = _with_typed_cells(activity, rules).withColumn("bad_column", invalid_col)
    string_casts = ", ".join(f"string({name})" for name in activity.columns)
    raw_expr = f"if(bad_column IS NULL, null, array({string_casts})) AS raw"
    select_exprs = (
        f"typed_{name} AS {name}" if name in typed_cols else name
        for name in activity.columns
    )
    return flagged.selectExpr(*select_exprs, "bad_column", raw_expr)


def typed_activity(
    activity: DataFrame, rules: ActivityRules = ActivityRules()
) -> DataFrame:
    """Return the valid usage rows with typed columns. Already typed input is returned unchanged."""
    if activity.schema["matched"].dataType == TimestampNTZType():
        return activity
    return (
        checked_activity(activity, rules)
        .filter("bad_column IS NULL")
        .drop("bad_column", "raw")
    )


def split_activity(
    activity: DataFrame,
    rules: ActivityRules = ActivityRules(),
    columns: Sequence[str] = USAGE_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Split usage into valid rows (typed ``columns``) and invalid rows (raw values) in one scan."""
    validated = checked_activity(activity, rules).selectExpr(
        *columns, "bad_column", "raw"
    )
    materialized = materialize(validated, "usage")
    raw_exprs = (
        f"CAST(raw[{i}] AS {dtype}) {name}"
        for i, (name, dtype) in enumerate(activity.dtypes)
    )
    return (
        materialized.filter("bad_column IS NULL").selectExpr(*columns),
        materialized.filter("bad_column IS NOT NULL").selectExpr(
            *raw_exprs, "bad_column"
        ),
    )


def measure_sum_aggs() -> list[Column]:
    """Return a sum expression for each measure, including averaged ones, aliased to its name."""
    return [F.sum(name).alias(name) for name in MEASURES]


def aggregate_usage_by_timestamp(
    activity: DataFrame, rules: ActivityRules = ActivityRules()
) -> DataFrame:
    """Aggregate valid usage by account and timestamp ``at`` into ``n_rows`` and measure sums."""
    return (
        typed_activity(activity, rules)
        .groupBy("account_id", F.col("matched").alias("at"))
        .agg(F.count("*").alias("n_rows"), *measure_sum_aggs())
    )


def build_usage_events(
    activity: DataFrame, rules: ActivityRules = ActivityRules()
) -> DataFrame:
    """Build usage events, pre-aggregating hot accounts with :func:`aggregate_usage_by_timestamp`.

    Other accounts keep their individual rows in the same schema. Those rows rarely share a
    timestamp, so aggregating them is not worth a shuffle.
    """
    salt_count = detect_hot_keys(activity, "account_id")
    typed = typed_activity(
        activity if salt_count is None else activity.filter(salt_count == 1), rules
    )
    events = typed.selectExpr("account_id", "matched AS at", "1L AS n_rows", *MEASURES)
    return (
        events
        if salt_count is None
        else events.union(
            aggregate_usage_by_timestamp(activity.filter(salt_count > 1), rules)
        )
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Convert the sums of averaged measures to means over ``n_rows``, or 0 if there are no rows.

    Always apply this last, since sums can be re-aggregated and means cannot.
    """
    return totals.withColumns(
        {
            name: F.coalesce(F.try_divide(name, "n_rows"), F.lit(0.0))
            for name in AVERAGED_MEASURES
        }
    )
