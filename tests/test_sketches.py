"""Tests that approximate reports stay within their stated error bounds."""

import duckdb
import numpy as np
import pytest

from renewcast.catalog import MEASURES
from renewcast.plans.usage import estimate_active_accounts
from renewcast.queries import reports
from tests.support import data_dir, run_sql


def test_approx_quantiles_are_within_rank_error_bound(spark):
    input_dir = data_dir("sf0.1")
    usage_pdf = (
        run_sql("prepare_activity", input_dir).to_pandas().dropna(subset="matched")
    )
    usage_by_year = dict(list(usage_pdf.groupby(usage_pdf.matched.dt.year)))
    estimates = reports.approx_activity_quantiles(spark, input_dir).collect()
    assert len(estimates) == len(usage_by_year) * len(MEASURES) * 4
    for year, measure, percentile, estimate, n_rows in estimates:
        values = usage_by_year[year][measure].to_numpy()
        assert n_rows == len(values) and estimate in values
        assert np.sum(values < estimate) <= (percentile / 100 + 0.001) * n_rows + 1
        assert np.sum(values <= estimate) >= (percentile / 100 - 0.001) * n_rows - 1


def test_approx_distinct_counts_are_within_five_percent(spark):
    usage_df = spark.range(300_000).selectExpr(
        "CASE id % 100 WHEN 0 THEN null WHEN 1 THEN '' ELSE string(id % 70001) END AS account_id",
        "if(id % 7 = 0, null, string(id % 3)) AS login_name",
        "if(id % 11 = 0, 'soon', string(date_add('2021-11-01', int(id % 97)))) AS matched",
    )
    exact = duckdb.from_arrow(usage_df.toArrow()).query(
        "usage",
        """SELECT span, count(*), count(DISTINCT account_id), count(DISTINCT account_id || '/' || login_name)
           FROM (SELECT *, unnest([matched[:7], matched[:4], 'all']) AS span FROM usage)
           WHERE account_id IS NOT NULL AND matched <> 'soon' GROUP BY span ORDER BY span""",
    )
    for actual, expected in zip(
        sorted(estimate_active_accounts(usage_df).collect()),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_monthly_yearly_and_overall_row_totals_match(spark, awkward):
    report_pdf = reports.approx_active_accounts(spark, awkward).toPandas()
    assert report_pdf.groupby(report_pdf.span.str.len()).n_rows.sum().nunique() == 1
