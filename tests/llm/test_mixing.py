"""Tests for proportionate-fair (Pfair) source mixing and its lag bound on every prefix."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renewcast.llm.mixing import (
    Mixture,
    compute_balanced_mixture,
    mix_sources,
    build_pfair_schedule,
)
from renewcast.sources.storage import create_local_dataframe
from tests.support import assert_same_rows


def create_sources_df(spark, sizes: dict[str | None, int]):
    return create_local_dataframe(
        spark, enumerate(Counter(sizes).elements()), "doc_id bigint, source string"
    )


def collect_in_order(mixed_df) -> list:
    rows = mixed_df.filter("position IS NOT NULL").orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8))
def test_pfair_lag_is_less_than_one_block(shares):
    schedule = build_pfair_schedule(shares)
    cycle_length = sum(shares)
    assert sorted(sum(schedule, [])) == list(range(cycle_length))
    for share, slots in zip(shares, schedule):
        for time in range(1, cycle_length + 1):
            assert (
                abs(sum(slot < time for slot in slots) * cycle_length - share * time)
                < cycle_length
            )


def test_every_prefix_matches_weights_until_source_is_exhausted(spark):
    docs_df = create_sources_df(
        spark, {"web": 3000, "books": 301, "code": 400, None: 90, "rare": 90, "spam": 9}
    )
    mixture = Mixture(
        {"web": 50, "books": 30, "code": 10, "spam": 0, "absent": 40}, others=10
    )
    mixed_df = mix_sources(docs_df, mixture, block_size=3)
    weights = {"web": 0.5, "books": 0.3, "code": 0.1, None: 0.1}
    counts = Counter()
    for prefix_length, row in enumerate(collect_in_order(mixed_df), 1):
        stream = None if row.source == "rare" else row.source
        counts[stream] += 1
        assert row.weight == weights[stream] and row.release <= row.slot < row.deadline
        assert all(
            abs(counts[source] - weight * prefix_length) < 3
            for source, weight in weights.items()
        )
    assert counts["books"] == 301 and mixed_df.count() == docs_df.count()
    assert_same_rows(
        mix_sources(docs_df.repartition(5), mixture, block_size=3), mixed_df
    )


def test_balanced_mixture_downsamples_large_source_and_retains_small_sources(spark):
    docs_df = create_sources_df(
        spark, {"hot": 2000, "a": 400, "b": 200, "tiny": 5, "lone": 1, None: 3}
    )
    counts = Counter(
        row.source
        for row in collect_in_order(
            mix_sources(docs_df, compute_balanced_mixture(docs_df, 0.5))
        )
    )
    assert 690 <= counts["hot"] <= 710 and (
        counts["a"],
        counts["b"],
        counts["lone"],
    ) == (400, 200, 1)


@pytest.mark.parametrize("hot", ["hot", None])
def test_retains_long_tail_and_downsamples_hot_source(spark, hot):
    tail_sizes = {f"site{i}": 5 for i in range(8000)}
    docs_df = create_sources_df(spark, {hot: 20_000, **tail_sizes})
    rows = collect_in_order(mix_sources(docs_df, compute_balanced_mixture(docs_df)))
    assert Counter(row.source for row in rows) == {hot: 8000, **tail_sizes}
    for prefix_length in (12_000, 24_000, 36_000):
        counts = Counter(row.source for row in rows[:prefix_length])
        assert all(
            abs(counts[source] - 5 * prefix_length / len(rows)) < 2
            for source in tail_sizes
        )


def test_pooled_sources_are_capped_individually(spark):
    sizes = {f"site{i}": 9 if i % 2 else 2 for i in range(20_000)}
    docs_df = create_sources_df(spark, sizes)
    mixture = compute_balanced_mixture(docs_df, 0.5)
    mixed_df = mix_sources(docs_df, mixture)
    counts = Counter(row.source for row in collect_in_order(mixed_df))
    assert not mixture.shares and counts == {
        source: min(size, 4) for source, size in sizes.items()
    }
    assert_same_rows(mix_sources(docs_df.repartition(5), mixture), mixed_df)


def test_pooled_sources_of_equal_size_are_fully_retained(spark):
    docs_df = create_sources_df(spark, {f"site{i}": 5 for i in range(10_001)})
    assert (
        len(
            collect_in_order(
                mix_sources(docs_df, compute_balanced_mixture(docs_df, 0.5))
            )
        )
        == 50_005
    )


def test_null_ids_and_duplicate_rows_get_unique_positions(spark):
    docs_df = create_local_dataframe(
        spark, [(None, None), (1, "a"), (1, "a")], "doc_id bigint, source string"
    )
    assert (
        len(collect_in_order(mix_sources(docs_df, compute_balanced_mixture(docs_df))))
        == 3
    )


@pytest.mark.parametrize("shares", [{}, {"a": -1, "b": 2}, {"a": 10**6}])
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError, match="Shares"):
        Mixture(shares)
