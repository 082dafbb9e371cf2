"""Tests for the projection, encoding, scaling and frequency operators."""

import pytest

from renewcast.operators.columns import (
    drop_columns,
    select_features_and_label,
    union_by_name,
)
from renewcast.operators.encoding import fit_vocabularies, one_hot_encode
from renewcast.operators.frequencies import find_heavy_hitters, compute_value_counts
from renewcast.operators.scaling import FeatureRanges
from renewcast.sources.storage import create_local_dataframe
from tests.support import assert_same_rows


@pytest.fixture
def numbers(spark):
    return create_local_dataframe(
        spark, [(2, 3, 0), (4, 3, 1), (6, 3, 1)], "a int, b int, label int"
    )


def test_drop_columns_raises_on_unknown_column(numbers):
    assert drop_columns(numbers, "a").columns == ["b", "label"]
    with pytest.raises(ValueError, match="nope"):
        drop_columns(numbers, "a", "nope")


def test_features_default_to_all_columns_except_label(numbers):
    assert select_features_and_label(numbers, "label").columns == ["label", "a", "b"]
    assert select_features_and_label(numbers, "label", ["b", "a"]).columns == [
        "label",
        "b",
        "a",
    ]


def test_union_aligns_columns_by_name_and_keeps_duplicates(numbers):
    union_df = union_by_name([numbers.select("b"), numbers.select("a", "b").limit(1)])
    assert_same_rows(union_df, [(3, None)] * 3 + [(3, 2)])


def test_scaling_maps_values_to_unit_range_and_constants_to_zero(numbers):
    scaled_df = FeatureRanges.fit(numbers, ["a", "b"]).scale(numbers)
    assert_same_rows(scaled_df, [(0.0, 0.0, 0), (0.5, 0.0, 1), (1.0, 0.0, 1)])


def test_saved_ranges_scale_new_rows_without_clipping(spark, numbers, tmp_path):
    FeatureRanges.fit(numbers, ["a", "b"]).save(spark, str(tmp_path))
    ranges = FeatureRanges.load(spark, str(tmp_path))
    new_df = create_local_dataframe(spark, [(5, 10)], "b int, a int")
    assert_same_rows(ranges.scale(new_df), [(0.0, 2.0)])
    assert_same_rows(ranges.scale(new_df, shift_constant=True), [(2.0, 2.0)])


def test_one_hot_encoding_maps_unseen_categories_to_zero_vector(spark):
    train_df = create_local_dataframe(
        spark, zip(["b", "B", "a", "b", None]), "colour string"
    )
    new_df = create_local_dataframe(spark, zip(["a", "new", None]), "colour string")
    encoded_df = one_hot_encode(
        new_df, fit_vocabularies(train_df, ["colour"]), {"colour": "colour"}
    )
    assert_same_rows(
        encoded_df, [("a", 1, [0, 1, 0]), ("new", None, [0] * 3), (None, None, [0] * 3)]
    )


def test_value_counts_for_single_column(numbers):
    expected = [(1, 2, 2 / 3, "66.67%", 1), (0, 1, 1 / 3, "33.33%", 2)]
    assert_same_rows(compute_value_counts(numbers, "label"), expected)


def test_heavy_hitters_are_exact_when_cardinality_exceeds_bucket_count(spark):
    kind_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 50 = 1 AND id > 1 THEN -2 ELSE id END AS kind"
    df = spark.range(0, 50_000, numPartitions=7).selectExpr(kind_expr)
    assert_same_rows(find_heavy_hitters(df, "kind", 0.02), [(-1, 1000, 50_000)])
    assert find_heavy_hitters(df.limit(0), "kind", 0.02).isEmpty()
