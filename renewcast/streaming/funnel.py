"""Streaming job that updates funnel counts as opportunities arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.functions.dates import month_start
from renewcast.plans.opportunities import assign_funnel_stages
from renewcast.streaming.base import AggregateJob


class FunnelCountsJob(AggregateJob):
    """Counts open and closed opportunities by creation month and funnel stage."""

    schema = "month_start date, closed_flag string, dropoff_stage string, n_rows bigint"
    key = ("month_start", "closed_flag", "dropoff_stage")

    def shape(self, stream_df: DataFrame) -> DataFrame:
        funnel_df = assign_funnel_stages(stream_df).withColumn(
            "month_start", month_start(F.col("created"))
        )
        return funnel_df.groupBy(*self.key).agg(F.count("*").alias("n_rows"))
