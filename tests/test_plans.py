"""Tests that physical plans keep the properties required to scale."""

import re

import pytest
from pyspark.sql import functions as F

from renewcast.catalog import MEASURES
from renewcast.operators.joins import lookup_join
from renewcast.operators.skew import detect_hot_keys
from renewcast.plans.activity import checked_activity, typed_activity
from renewcast.plans.features import early_warning_features, feature_table
from renewcast.queries import common, learning, preparation, scoring
from renewcast.sources.storage import materialize
from renewcast.sources.tables import read_exports
from tests.support import REPORTING

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 80_000, numPartitions=16).selectExpr(
        "id", "id * (id % 2) AS key"
    )


def test_feature_table_avoids_python_udfs_cross_joins_and_single_partition(
    spark, tables, plan_of
):
    plan = plan_of(feature_table(read_exports(spark, tables), REPORTING))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert set(re.findall("Join condition: (.*)", plan)) == {"None"}
    assert not re.search("login_name|source_file|opt_out_start|meeting_time", plan)


def test_prepare_opportunities_pushes_down_filter_and_avoids_shuffle(
    spark, tables, plan_of
):
    plan = plan_of(preparation.prepare_opportunities(spark, tables))
    assert re.search(r"PushedFilters: .*In\(stage", plan) and "Exchange" not in plan


def test_each_activity_column_is_parsed_once(spark, tables, plan_of):
    activity_df = read_exports(spark, tables).activity
    parse_exprs = ["regexp_replace(matched#", *(f"RLIKE({name}#" for name in MEASURES)]
    for parse in (typed_activity, checked_activity):
        plan = plan_of(parse(activity_df))
        assert [plan.count(expr) for expr in parse_exprs] == [1] * 10


def test_leakage_check_scans_raw_activity_once(spark, awkward, monkeypatch):
    exports = read_exports(spark, awkward)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented = exports._replace(
        activity=exports.activity.mapInArrow(count_rows, exports.activity.schema)
    )
    for module in (common, learning):
        monkeypatch.setattr(module, "read_exports", lambda *_: instrumented)
    assert len(learning.feature_leakage_check(spark, awkward).collect()) == 2
    assert rows_scanned.value == exports.activity.count()


def test_scoring_with_all_models_avoids_shuffle(spark, tables, plan_of):
    assert not re.search(
        r"\bExchange", plan_of(scoring.predict_probability(spark, tables))
    )


@pytest.mark.parametrize("features", [feature_table, early_warning_features])
def test_heavily_duplicated_deal_does_not_skew_partitions(
    spark, tables, configure, features
):
    exports = read_exports(spark, tables)
    periods_df = preparation.prepare_periods(spark, tables)
    scored_df = periods_df.join(
        feature_table(exports, REPORTING), "account_id", "left_semi"
    )
    deal_df = exports.deals.filter(
        F.col("deal_id") == scored_df.agg(F.min("deal_id")).first()[0]
    ).limit(1)
    duplicates_df = deal_df.withColumn(
        "copy", F.expr("explode(sequence(1, 200000))")
    ).drop("copy")
    skewed_exports = exports._replace(
        deals=materialize(exports.deals.union(duplicates_df), "deals")
    )
    configure(
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    by_partition = features(skewed_exports, REPORTING).groupBy(F.spark_partition_id())
    sizes = [
        size
        for _, size, _ in by_partition.agg(F.count("*"), F.sum("responses")).collect()
    ]
    assert sum(sizes) > 200_000 and max(sizes) < 2 * sum(sizes) / 8


def test_salting_distributes_hot_key_across_partitions(lopsided, configure):
    configure(
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.adaptive.enabled": "false",
            "spark.renewcast.hotKeyRows": "999",
        }
    )
    joined_df = lookup_join(
        lopsided,
        lopsided.groupBy("key").count(),
        ["key"],
        hot=detect_hot_keys(lopsided, "key"),
    )
    sizes = [
        size
        for _, size in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count"))
        .collect()
    ]
    assert sum(sizes) == 80_000 and max(sizes) < 20_000


def test_aqe_skew_join_applies_to_aggregated_lookup(lopsided, configure, plan_of):
    configure(
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 80_000
    assert "skew=true" in plan_of(joined_df)
