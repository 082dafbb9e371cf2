"""Tests that sliced window calculations match standard Spark window functions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from renewcast.operators import ordered
from renewcast.operators.ordered import (
    GroupTotal,
    LastNonNull,
    NextRow,
    RunningSum,
    position,
)
from renewcast.operators.quantiles import compute_exact_quantiles, assign_quantile_bins
from renewcast.operators.skew import detect_hot_keys
from renewcast.sources.storage import create_local_dataframe
from tests.support import assert_same_rows, to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"g{i}" for i in range(30)]
    notes = [None] * 40 + ["x", "y"]
    records = [
        (rng.choice(keys), i, rng.randrange(9), rng.choice(notes)) for i in range(400)
    ]
    rng.shuffle(records)
    return create_local_dataframe(
        spark, records, "key string, at int, amount int, note string"
    )


def build_window_steps():
    return {
        "place": position(),
        "so_far": RunningSum(F.col("amount")),
        "total": GroupTotal(F.col("amount")),
        "known": LastNonNull(F.col("note")),
        "following": NextRow(F.struct("at", "note")),
    }


def apply_reference_window(df, partition_cols):
    window = Window.partitionBy(*partition_cols).orderBy("at")
    return df.select(
        "*",
        F.row_number().over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy(*partition_cols)),
        F.last("note", ignorenulls=True).over(window),
        F.lead(F.struct("at", "note")).over(window),
    )


def test_explicit_slices_match_reference_window(rows):
    result = ordered.scan_slices(
        rows, ["key"], ["at"], F.floor(F.col("at") / 25), **build_window_steps()
    )
    assert_same_rows(result, apply_reference_window(rows, ["key"]))


@pytest.mark.parametrize("group", [["key"], []])
def test_range_partitioned_slices_match_reference_window(rows, group):
    result = ordered.scan_large_groups(rows, group, ["at"], **build_window_steps())
    assert_same_rows(result, apply_reference_window(rows, group))


def test_only_hot_keys_are_sliced(rows):
    result = ordered.scan_groups(
        rows, ["key"], ["at"], detect_hot_keys(rows, "key"), **build_window_steps()
    )
    assert_same_rows(result, apply_reference_window(rows, ["key"]))
    sliced_df = rows.sparkSession.read.parquet(*result.inputFiles())
    assert {row.key for row in sliced_df.collect()} == {"hot", None}


def test_duplicate_rows_get_consecutive_row_numbers_across_slices(spark):
    duplicates_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id * 0 AS key", "id * 0 AS at"
    )
    result = ordered.scan_groups(
        duplicates_df,
        ["key"],
        ["at"],
        detect_hot_keys(duplicates_df, "key"),
        place=position(),
    )
    assert sorted(row.place for row in result.collect()) == list(range(1, 601))
    assert len(result.inputFiles()) >= 6


def test_large_partition_is_split_further(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    result = ordered.scan_large_groups(
        spark.range(300_000), [], [-F.col("id")], place=position()
    )
    assert result.filter("place + id = 300000").count() == 300_000


def test_empty_input_returns_empty_result(rows):
    assert ordered.scan_large_groups(
        rows.limit(0), [], ["at"], **build_window_steps()
    ).isEmpty()


def test_quantiles_match_numpy(rows):
    quantiles = {"least": 0, "third": 0.33, "median": 0.5, "most": 1}
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in rows.groupBy("key").agg(F.collect_list("amount")).collect()
    ]
    assert_same_rows(
        compute_exact_quantiles(rows, ["key"], "amount", quantiles), expected
    )


def test_duplicate_bin_edges_produce_empty_bins(spark):
    df = create_local_dataframe(spark, zip([12, 12, 12, 12, 36, None]), "term int")
    assert set(to_sorted_rows(assign_quantile_bins(df, "term"))) == {
        (12, 0, 12.0, 12.0),
        (36, 3, 12.0, 36.0),
        (None, None, None, None),
    }
