"""Date arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` depend on the session time zone
and ``add_months`` drops the time of day, so these helpers avoid using them on timestamps.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the given date as a timestamp literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def plus_months(ts: Column, months: Column | int) -> Column:
    """Add months, keeping the time of day and clamping to the end of a shorter month."""
    return ts + F.make_ym_interval(months=F.lit(months))


def plus_days(ts: Column, days: int) -> Column:
    """Add days as fixed 24-hour intervals."""
    return ts + F.make_dt_interval(F.lit(days))


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return whole seconds from ``start_ts`` to ``end_ts``; negative if ``end_ts`` is earlier."""
    return (end_ts - start_ts).cast("bigint")


def month_start(ts: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(ts.cast("date"), "month")


def ceil_to_period_start(ts: Column, unit: str) -> Column:
    """Return the start date of the first ``month`` or ``quarter`` beginning at or after ``ts``."""
    adjusted_date = (ts - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    return F.add_months(F.trunc(adjusted_date, unit), {"month": 1, "quarter": 3}[unit])


def generate_month_starts(start: Column, end: Column, step: int = 1) -> Column:
    """Return every ``step``-th month start from ``start`` to ``end`` inclusive, or null if none."""
    months = F.months_between(end, start).cast("int")
    offsets = F.when(months >= 0, F.sequence(F.lit(0), months, F.lit(step)))
    return F.transform(offsets, lambda offset: F.add_months(start, offset))


def quarter_label(ts: Column) -> Column:
    """Format a timestamp as a quarter label, e.g. ``2021Q2``."""
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def extract_calendar_parts(column: str) -> list[Column]:
    """Extract the year, quarter, month and quarter label from a timestamp column."""
    return [
        F.year(column).alias(f"{column}_year"),
        F.quarter(column).alias(f"{column}_quarter"),
        F.month(column).alias(f"{column}_month"),
        quarter_label(F.col(column)).alias("quarter_label"),
    ]
