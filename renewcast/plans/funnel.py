"""Sales funnel reports. All functions take cleaned opportunities."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.dates import SECONDS_PER_DAY, seconds_between
from renewcast.functions.funnel import funnel_stage_index
from renewcast.operators.joins import lookup_join
from renewcast.operators.quantiles import compute_exact_quantiles
from renewcast.sources.storage import materialize

MILESTONES = (
    "created",
    "review_set",
    "review_completed",
    "meeting_set",
    "meeting_completed",
    "disposition_date",
)
_STAGE_COUNT_COLUMNS = (
    "reached_review_set",
    "reached_review_completed",
    "reached_meeting_set",
    "n_won",
)


def compute_funnel_by_quarter(opportunities: DataFrame) -> DataFrame:
    """Count the opportunities that reached each funnel stage, by creation quarter and lead source."""
    step, n_closed = F.col("step"), F.col("n_closed")
    counts = (
        opportunities.dropna(subset="created")
        .withColumn("step", funnel_stage_index(F.col("dropoff_stage")))
        .groupBy("quarter_label", "lead_source")
        .agg(
            F.count("*").alias("n_closed"),
            F.count_distinct("account_id").alias("n_accounts"),
            *(
                F.count_if(step >= i).alias(name)
                for i, name in enumerate(_STAGE_COUNT_COLUMNS, start=1)
            ),
        )
    )
    # The window runs after aggregation, so each partition has only one row per lead source.
    quarter_total = F.sum(n_closed).over(Window.partitionBy("quarter_label"))
    return counts.withColumns(
        {
            "win_rate": F.col("n_won") / n_closed,
            "quarter_share": n_closed / quarter_total,
        }
    )


def compute_step_durations(opportunities: DataFrame) -> DataFrame:
    """Summarize the days between consecutive milestones, by outcome and lead source.

    Negative durations are counted but excluded from the mean and quantiles.
    """
    group_keys = ["stage", "lead_source", "step"]
    duration_exprs = (
        (seconds_between(F.col(start), F.col(end)) / SECONDS_PER_DAY).alias(end)
        for start, end in pairwise(MILESTONES)
    )
    durations = materialize(
        opportunities.select("stage", "lead_source", *duration_exprs), "durations"
    )
    steps = durations.unpivot(["stage", "lead_source"], None, "step", "days").dropna(
        subset="days"
    )
    is_non_negative = F.col("days") >= 0
    counts = steps.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_non_negative).alias("n_backward"),
        F.avg(F.when(is_non_negative, F.col("days"))).alias("mean_days"),
    )
    probabilities = {"median_days": 0.5, "p90_days": 0.9}
    quantiles = compute_exact_quantiles(
        steps.filter(is_non_negative), group_keys, "days", probabilities
    )
    return lookup_join(counts, quantiles.drop("n_values"), group_keys)
