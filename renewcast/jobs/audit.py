"""Audit job: backtest churn warnings from an earlier date against actual outcomes."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from renewcast.jobs.locations import InputPaths, OutputPaths
from renewcast.jobs.prepare import checked_exports, store_feature_table
from renewcast.jobs.run import report_from_features
from renewcast.plans.hindsight import filter_exports_as_of, add_actual_outcomes
from renewcast.plans.periods import build_membership_periods
from renewcast.settings import HyperparameterGrid, PreparationConfig
from renewcast.sources.filesystem import temporary_scope
from renewcast.sources.storage import write_table


@temporary_scope()
def audit_warnings(
    spark: SparkSession,
    inputs: InputPaths,
    outputs: OutputPaths,
    settings: PreparationConfig,
    issued: date,
    grid: HyperparameterGrid = HyperparameterGrid(),
) -> DataFrame:
    """Retrain and score on point-in-time data as of ``issued``, then join each report row to its
    period's actual status on the reporting date in ``settings``.

    The backtest run and its ``outcomes`` are written to a dated directory under
    ``outputs.audits``, so the current model and report are not overwritten.
    """
    if issued >= settings.reporting.as_of:
        raise ValueError(
            f"Warnings of {issued} cannot be judged on {settings.reporting.as_of}"
        )
    audit_dir = f"{outputs.audits}/{issued}"
    backtest_outputs = OutputPaths.under(audit_dir)
    backtest_settings = replace(
        settings, reporting=replace(settings.reporting, as_of=issued)
    )

    exports = checked_exports(spark, inputs, backtest_outputs, backtest_settings)
    _validate_export_times(exports.activity)
    as_of_exports = filter_exports_as_of(exports, issued)
    features_df = store_feature_table(
        as_of_exports,
        backtest_outputs,
        backtest_settings.reporting,
        backtest_settings.features,
    )
    report_df = report_from_features(
        features_df, backtest_outputs, backtest_settings, grid
    )
    current_periods_df = build_membership_periods(exports.deals, settings.reporting)
    return write_table(
        add_actual_outcomes(report_df, current_periods_df), f"{audit_dir}/outcomes"
    )


def _validate_export_times(activity_df: DataFrame) -> None:
    """Require ``exported_at`` on every usage row, or active members would appear inactive."""
    if (
        "exported_at" not in activity_df.columns
        or not activity_df.filter("exported_at IS NULL").isEmpty()
    ):
        raise ValueError(
            "An audit needs exported_at on every usage row, to know when it arrived"
        )
