"""Tests for reports that join usage to periods, covering edge cases and shuffle volume."""

from datetime import date, timedelta

import pytest

from renewcast.catalog import MEASURES
from renewcast.operators import intervals
from renewcast.queries.index import get_all_queries
from renewcast.sources.layouts import DEALS
from tests.awkward_tables import write_rows
from tests.support import assert_matches_sql, collect_plan_metric

QUERIES = get_all_queries()

# All accounts, deals and usage rows here are synthetic test data.
FIRMS = [f"firm {i}" for i in range(10)]
DAYS = [str(date(2020, 11, 1) + timedelta(offset)) for offset in range(500)]
BASE_DEAL = dict.fromkeys(DEALS.columns, "x") | {
    "activated": "2020-12-01",
    "membership_length": "12",
}
DEAL_ROWS = [BASE_DEAL | {"account_id": account_id} for account_id in FIRMS]


@pytest.fixture(
    params=["interval_position", "usage_before_expiry", "activity_outside_periods"]
)
def name(request):
    return request.param


def usage(account_ids, days) -> list[dict]:
    measures = {"cases_matched": "3", "responses": "2"}
    return [
        measures | {"account_id": account_id, "matched": day}
        for account_id in account_ids
        for day in days
    ]


def write_exports(folder, deals, activity) -> str:
    for table, rows in {
        "deals": deals,
        "opportunities": [],
        "activity": activity,
    }.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def count_shuffled_rows(df) -> int:
    return sum(collect_plan_metric(df, "Exchange", "shuffleRecordsWritten"))


def test_non_skewed_usage_is_shuffled_once(spark, tmp_path, name):
    activity = usage(FIRMS, DAYS)
    folder = write_exports(tmp_path, DEAL_ROWS, activity)
    result = QUERIES[name](spark, folder)
    assert count_shuffled_rows(result) < 1.5 * len(activity)
    assert_matches_sql(result, name, folder)


def test_non_skewed_usage_uses_shuffled_hash_join(spark, tmp_path, name):
    activity = usage(FIRMS, DAYS)
    result = QUERIES[name](spark, write_exports(tmp_path, DEAL_ROWS, activity))
    assert sum(collect_plan_metric(result, "ShuffledHashJoin", "numOutputRows")) > 0
    assert (
        sum(collect_plan_metric(result, "SortMergeJoin", "numOutputRows"))
        < len(activity) / 2
    )


def test_hot_key_usage_is_aggregated_before_shuffle(spark, configure, tmp_path, name):
    configure({"spark.renewcast.hotKeyRows": "100"})
    activity = usage(FIRMS[:1], DAYS[::50]) * 500 + usage(FIRMS, DAYS[::100])
    folder = write_exports(tmp_path, DEAL_ROWS, activity)
    result = QUERIES[name](spark, folder)
    assert count_shuffled_rows(result) < len(activity) / 10
    assert_matches_sql(result, name, folder)


def test_unmatched_usage_aggregates_only_reported_measure(
    spark, awkward, many_slices, capsys
):
    QUERIES["activity_outside_periods"](spark, awkward).explain("formatted")
    plan = capsys.readouterr().out
    assert [measure for measure in MEASURES if f"sum({measure}#" in plan] == [
        "cases_matched"
    ]


@pytest.mark.parametrize("listed_periods", [2, 10_000])
def test_handles_edge_cases_without_hot_keys(
    spark, awkward, monkeypatch, name, listed_periods
):
    monkeypatch.setattr(intervals, "_LISTED_PERIODS", listed_periods)
    assert_matches_sql(QUERIES[name](spark, awkward), name, awkward)


@pytest.mark.parametrize(
    ("deal_copies", "usage_copies"), [(2, 2), (1, 0), (0, 1), (0, 0)]
)
def test_handles_nulls_duplicates_and_empty_tables(
    spark, tmp_path, name, deal_copies, usage_copies
):
    deals = [
        *DEAL_ROWS,
        BASE_DEAL | {"account_id": None},
        BASE_DEAL | {"account_id": ""},
    ]
    days = [
        None,
        "",
        "2020-11-30",
        "2020-12-01",
        "2020-12-06",
        "2021-12-01",
        "2021-12-01 00:00:01",
    ]
    activity = usage([FIRMS[0], "", "unknown", None], days)
    folder = write_exports(tmp_path, deals * deal_copies, activity * usage_copies)
    assert_matches_sql(QUERIES[name](spark, folder), name, folder)
