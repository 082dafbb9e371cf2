"""Tests for backtesting warnings, issued from data as of a year earlier, against actual outcomes."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from renewcast.catalog import (
    STATUS_ACTIVE,
    CHURN_VERDICT,
    STATUS_CHURNED,
    STATUS_IN_GRACE,
    RENEW_VERDICT,
    STATUS_RENEWED,
)
from renewcast.jobs.audit import audit_warnings
from renewcast.jobs.locations import InputPaths, OutputPaths
from renewcast.plans.hindsight import add_actual_outcomes
from renewcast.settings import PreparationConfig
from renewcast.sources.storage import create_local_dataframe
from tests.awkward_tables import write_rows
from tests.support import REPORTING, assert_same_rows

ISSUE_DATE = date(2022, 6, 15)


def test_prediction_is_evaluated_only_when_outcome_is_known(spark):
    cases = [
        (CHURN_VERDICT, STATUS_CHURNED, True),
        (CHURN_VERDICT, STATUS_RENEWED, False),
        (CHURN_VERDICT, STATUS_IN_GRACE, None),
        (RENEW_VERDICT, STATUS_RENEWED, True),
        (RENEW_VERDICT, STATUS_CHURNED, False),
        (RENEW_VERDICT, STATUS_ACTIVE, None),
        (RENEW_VERDICT, None, None),
    ]
    expected = [
        ("a", period_no, *case) for period_no, case in enumerate(cases, start=1)
    ]
    schema = "account_id string, period_no int, prediction string, status string, right boolean"
    df = create_local_dataframe(spark, expected, schema)
    evaluated_df = add_actual_outcomes(
        df.drop("status", "right"), df.dropna(subset="status")
    )
    assert_same_rows(evaluated_df, expected)


def test_audit_requires_past_issue_date_and_export_timestamps(spark, awkward, tmp_path):
    inputs = InputPaths.tables_in(awkward)
    outputs = OutputPaths.under(f"{tmp_path}/out")
    with pytest.raises(ValueError, match="cannot be judged"):
        audit_warnings(
            spark, inputs, outputs, PreparationConfig(REPORTING), REPORTING.as_of
        )
    write_rows(
        tmp_path / "usage.parquet",
        "activity",
        [{"exported_at": datetime(2020, 1, 1)}, {}],
    )
    null_timestamp_inputs = replace(inputs, activity=f"{tmp_path}/usage.parquet")
    with pytest.raises(ValueError, match="exported_at"):
        audit_warnings(
            spark,
            null_timestamp_inputs,
            outputs,
            PreparationConfig(REPORTING),
            ISSUE_DATE,
        )
    assert not (tmp_path / "out").exists()
