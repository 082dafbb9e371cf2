"""Streaming job that updates churn scores as usage data arrives."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import (
    MEASURES,
    OPEN_STATUSES,
    PERIOD_KEY,
    PERIOD_SCHEMA,
    SALES_COLUMNS,
    TERM_COLUMNS,
)
from renewcast.functions.dates import start_of_day
from renewcast.functions.likelihood import sigmoid, describe_prediction
from renewcast.model.linear import LinearModel
from renewcast.operators.scaling import RANGE_SCHEMA, FeatureRanges
from renewcast.plans.activity import USAGE_COLUMNS, typed_activity, with_means
from renewcast.plans.features import build_sales_features
from renewcast.settings import ReportingConfig
from renewcast.sources.storage import materialize
from renewcast.sources.versioned import BatchLog, VersionedTable
from renewcast.streaming.base import UpsertJob
from renewcast.streaming.usage import MEASURE_SCHEMA, compute_usage_deltas

_COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in (*TERM_COLUMNS, *SALES_COLUMNS))
_USAGE_COLUMNS = ("n_rows", *MEASURES)
_USAGE_TYPE = f"struct<n_rows bigint, {MEASURE_SCHEMA}>"


@dataclass(frozen=True)
class ChurnScoringJob(UpsertJob):
    """Scores churn likelihood for each open membership. Call :meth:`begin_with` before starting.

    The stream carries all usage. Rows exported before ``history_before`` are historical and are
    used to fit the scaling ranges. A batch rescores only the affected periods, unless it contains
    historical rows, however late. In that case the ranges are refitted and all periods rescored.
    """

    history_before: date

    schema = (
        "account_id string, period_no int, status string, "
        "prediction string, churn_before double, churn_likelihood double"
    )
    key = PERIOD_KEY

    @property
    def totals(self) -> VersionedTable:
        """Unscaled sales features and ``history`` and ``recent`` usage totals for each period."""
        schema = f"{PERIOD_SCHEMA}, {_COUNT_SCHEMA}, history {_USAGE_TYPE}, recent {_USAGE_TYPE}"
        return VersionedTable(self.spark, f"{self.folder}/totals", schema, self.key)

    @property
    def ranges(self) -> BatchLog:
        """The fitted scaling ranges, one set per batch that changed the historical usage."""
        return self.log("ranges", RANGE_SCHEMA)

    @property
    def model_path(self) -> str:
        """The path of the job's saved model."""
        return f"{self.folder}/model"

    def begin_with(
        self,
        deals_df: DataFrame,
        opportunities_df: DataFrame,
        reporting: ReportingConfig,
        model: LinearModel,
    ) -> None:
        """Initialize the model, periods and sales features. Existing state is kept on restart."""
        if self.totals.version() is None:
            model.save(self.spark, self.model_path)
            zero_usage = F.struct(*[F.lit(0)] * len(_USAGE_COLUMNS)).cast(_USAGE_TYPE)
            periods_df = build_sales_features(deals_df, opportunities_df, reporting)
            self.totals.create(
                periods_df.withColumns({"history": zero_usage, "recent": zero_usage})
            )
        if self.table.version() is None:
            self.table.create(self._all_scores(0))

    def store(self, batch_df: DataFrame, number: int) -> None:
        is_history = (F.col("exported_at") < start_of_day(self.history_before)).alias(
            "is_history"
        )
        usage_df = materialize(
            typed_activity(batch_df).select(*USAGE_COLUMNS, is_history), "usage"
        )
        account_keys = usage_df.select("account_id")
        usage_by_kind = {
            "history": usage_df.filter("is_history"),
            "recent": usage_df.filter("NOT is_history"),
        }
        usage_by_kind = {
            kind: df for kind, df in usage_by_kind.items() if not df.isEmpty()
        }
        if not usage_by_kind:
            return

        existing_df = totals_df = materialize(
            self.totals.read(number - 1, account_keys), "totals"
        )
        for kind, df in usage_by_kind.items():
            delta_struct = F.struct(*_USAGE_COLUMNS).alias(f"more_{kind}")
            deltas_df = compute_usage_deltas(existing_df, df).select(
                *self.key, delta_struct
            )
            totals_df = totals_df.join(deltas_df, list(self.key), "left").withColumn(
                kind, _increment_totals(kind)
            )
        delta_columns = [f"more_{kind}" for kind in usage_by_kind]
        updated_df = totals_df.dropna(how="all", subset=delta_columns).drop(
            *delta_columns
        )
        self.totals.replace(number, updated_df)

        if "history" in usage_by_kind:
            self.table.replace(number, self._all_scores(number))
        else:
            changed_keys = self.totals.changed_keys(number - 1, number)
            self.table.replace(
                number, self._scores(self.totals.read(keys=changed_keys))
            )

    def _all_scores(self, number: int) -> DataFrame:
        """Fit and save the scaling ranges on historical usage, then score all open periods."""
        totals_df = self.totals.read()
        model = LinearModel.load(self.spark, self.model_path)
        ranges = FeatureRanges.fit(
            with_means(totals_df.select("*", "history.*")), list(model.weights)
        )
        self.ranges.append(number, ranges.to_table(self.spark))
        return self._scores(totals_df)

    def _scores(self, totals_df: DataFrame) -> DataFrame:
        model = LinearModel.load(self.spark, self.model_path)
        ranges = FeatureRanges.load(
            self.spark, self.ranges.folder(self.ranges.batches()[-1])
        )

        def add_score(
            df: DataFrame, usage_template: str, output_column: str
        ) -> DataFrame:
            usage_exprs = (
                f"{usage_template.format(column)} AS {column}"
                for column in _USAGE_COLUMNS
            )
            features_df = with_means(
                df.selectExpr("struct(*) AS unscaled", "*", *usage_exprs)
            )
            scaled_df = ranges.scale(features_df, shift_constant=True)
            return scaled_df.select("unscaled.*", model.score().alias(output_column))

        baseline_df = add_score(
            totals_df.filter(F.col("status").isin(*OPEN_STATUSES)),
            "history.{}",
            "before",
        )
        return add_score(baseline_df, "history.{0} + recent.{0}", "now").select(
            *self.key,
            "status",
            describe_prediction(F.col("now")).alias("prediction"),
            sigmoid(-F.col("before")).alias("churn_before"),
            sigmoid(-F.col("now")).alias("churn_likelihood"),
        )


def _increment_totals(kind: str) -> Column:
    sum_exprs = (
        f"{kind}.{name} + coalesce(more_{kind}.{name}, 0) AS {name}"
        for name in _USAGE_COLUMNS
    )
    return F.expr(f"struct({', '.join(sum_exprs)})")
