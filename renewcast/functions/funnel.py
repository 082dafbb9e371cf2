"""Column expressions that classify opportunities by sales funnel stage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast import catalog
from renewcast.functions.text import map_values


def is_closed(stage: Column) -> Column:
    """Return whether an opportunity is closed (won or lost)."""
    return stage.isin(catalog.STAGE_WON, catalog.STAGE_LOST)


def closed_flag(stage: Column) -> Column:
    """Return ``Closed`` for a won or lost opportunity, otherwise ``Ongoing``."""
    return F.when(is_closed(stage), "Closed").otherwise("Ongoing")


def dropoff_stage(
    stage: Column, review_set: Column, review_completed: Column, meeting_set: Column
) -> Column:
    """Return the furthest funnel stage that an opportunity reached.

    The stage is derived from milestone dates for lost opportunities, and for open ones under
    review with no meeting scheduled. Otherwise the stage entered by sales staff is used.
    """
    furthest_milestone = (
        F.when(meeting_set.isNotNull(), catalog.STAGE_MEETING_SET)
        .when(review_completed.isNotNull(), catalog.STAGE_REVIEW_COMPLETED)
        .when(review_set.isNotNull(), catalog.STAGE_REVIEW_SET)
        .otherwise(catalog.STAGE_CREATED)
    )
    is_under_review = review_set.isNotNull() & meeting_set.isNull()
    return (
        F.when(stage == catalog.STAGE_WON, catalog.STAGE_WON)
        .when((stage == catalog.STAGE_LOST) | is_under_review, furthest_milestone)
        .when(stage == catalog.STAGE_PROSPECT, catalog.STAGE_CREATED)
        .when(
            stage.isin(
                catalog.STAGE_REVIEW_SET,
                catalog.STAGE_REVIEW_COMPLETED,
                catalog.STAGE_MEETING_SET,
            ),
            stage,
        )
        .otherwise(catalog.STAGE_UNKNOWN)
    )


def funnel_stage_index(funnel_stage: Column) -> Column:
    """Return the index of a funnel stage (0 to 4), or null for an unknown stage."""
    return map_values(
        funnel_stage, {name: index for index, name in enumerate(catalog.FUNNEL_STAGES)}
    )
