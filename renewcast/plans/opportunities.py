"""Clean the opportunity export and count opportunities by lead source and funnel stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import DEFAULT_LEAD_SOURCE, SOURCE_COLUMNS, STAGE_COLUMNS
from renewcast.functions.cells import parse_date
from renewcast.functions.dates import extract_calendar_parts
from renewcast.functions.funnel import (
    closed_flag,
    dropoff_stage,
    funnel_stage_index,
    is_closed,
)
from renewcast.functions.missing import missing_ratio
from renewcast.operators.columns import with_columns_computed_once
from renewcast.operators.encoding import category_count_aggs
from renewcast.sources.layouts import OPPORTUNITIES

CHECKED_COLUMNS = OPPORTUNITIES.columns_through("n_opportunities")

_MILESTONES = ("review_set", "review_completed", "meeting_set")
_OTHER_DATE_COLUMNS = (
    "order_date",
    "disposition_date",
    "meeting_completed",
    "meeting_time",
)


def is_closed_opportunity() -> Column:
    """Return a predicate matching raw opportunities that have a contact and are won or lost."""
    return F.col("contact_id").isNotNull() & is_closed(F.col("stage"))


def parse_date_columns(opportunities: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse date columns as timestamps. Unparseable values become null."""
    return with_columns_computed_once(
        opportunities, {name: parse_date(F.col(name)) for name in columns}
    )


def add_dropoff_stage(opportunities: DataFrame) -> DataFrame:
    """Parse the milestone dates and derive ``dropoff_stage`` from them."""
    stage = dropoff_stage(F.col("stage"), *map(F.col, _MILESTONES))
    return parse_date_columns(opportunities, _MILESTONES).withColumn(
        "dropoff_stage", stage
    )


def assign_funnel_stages(opportunities: DataFrame) -> DataFrame:
    """Assign a funnel stage to every open or closed opportunity that has a contact."""
    return add_dropoff_stage(opportunities.dropna(subset="contact_id")).select(
        "opportunity_id",
        "contact_id",
        "account_id",
        parse_date(F.col("created")).alias("created"),
        "stage",
        closed_flag(F.col("stage")).alias("closed_flag"),
        "dropoff_stage",
        funnel_stage_index(F.col("dropoff_stage")).alias("funnel_step"),
    )


def get_closed_opportunities(opportunities: DataFrame) -> DataFrame:
    """Return won and lost opportunities, filling null lead sources and parsing only ``created``."""
    closed = opportunities.filter(is_closed_opportunity())
    return parse_date_columns(
        closed.fillna(DEFAULT_LEAD_SOURCE, subset="lead_source"), ["created"]
    )


def get_usable_opportunities(opportunities: DataFrame) -> DataFrame:
    """Return closed opportunities with the account ID and creation date needed to join to periods."""
    return get_closed_opportunities(opportunities).filter(
        "account_id IS NOT NULL AND created IS NOT NULL"
    )


def clean_opportunities(opportunities: DataFrame) -> DataFrame:
    """Return closed opportunities with all dates parsed and the funnel drop-off stage added."""
    with_missing_ratio = opportunities.withColumn(
        "missing_ratio", missing_ratio(CHECKED_COLUMNS)
    )
    return add_dropoff_stage(get_closed_opportunities(with_missing_ratio)).select(
        "opportunity_id",
        "contact_id",
        "account_id",
        "stage",
        "lead_source",
        "dropoff_stage",
        "created",
        *_MILESTONES,
        *(parse_date(F.col(name)).alias(name) for name in _OTHER_DATE_COLUMNS),
        *extract_calendar_parts("created"),
        "missing_ratio",
    )


def count_by_category(usable_opportunities: DataFrame) -> DataFrame:
    """Count opportunities per account and creation time, with a column per known source and stage."""
    return (
        add_dropoff_stage(usable_opportunities)
        .groupBy("account_id", "created")
        .agg(
            *category_count_aggs("lead_source", SOURCE_COLUMNS),
            *category_count_aggs("dropoff_stage", STAGE_COLUMNS),
            F.count("*").alias("oppty_count"),
        )
    )
