"""Tests for exact deduplication, checked against a reference grouping."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from renewcast.llm import exact_dedup
from renewcast.llm.exact_dedup import mark_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, create_corpus, lower_ascii

CASES = [
    (1, "Hello"),
    (2, "hELLO"),
    (3, "Hello "),
    (4, "École"),
    (5, "éCOLE"),
    (None, "hello"),
]


def assert_grouped(result_df, rows, choose_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    actual = result_df.collect()
    assert sorted((repr((row.doc_id, row.text)) for row in actual)) == sorted(
        map(repr, rows)
    )
    for row in actual:
        ids = groups[lower_ascii(row.text)]
        assert row.keep_id == choose_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        assert row.group_size == len(ids)
        assert row.text_sha256 == sha256(lower_ascii(row.text).encode()).hexdigest()
    kept_rows = [row for row in actual if row.kept]
    assert sorted(lower_ascii(row.text) for row in kept_rows) == sorted(groups)
    assert all(row.doc_id == row.keep_id for row in kept_rows)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_marks_duplicates_in_edge_case_rows(spark, keep, choose):
    rows = [*CASES, *EDGE_CASE_ROWS]
    assert_grouped(
        mark_exact_duplicates(create_corpus(spark, rows), keep), rows, choose
    )


def test_merges_large_groups_by_content_when_range_keys_collide(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_range_key", lambda content: F.substring(content, 1, 1)
    )
    rows = [
        *((i, f"Hot {i % 2}") for i in range(10, 2000)),
        *[(7, "hot row")] * 500,
        *CASES,
    ]
    assert_grouped(
        mark_exact_duplicates(create_corpus(spark, rows), "largest"), rows, max
    )


def test_custom_normalisation(spark):
    result_df = mark_exact_duplicates(
        create_corpus(spark, CASES), normalised=F.trim("text")
    )
    assert {row.doc_id: row.keep_id for row in result_df.collect() if not row.kept} == {
        3: 1
    }


@pytest.mark.parametrize("copies", [0, 2000])
def test_plan_has_one_range_shuffle_and_no_python_udfs(
    spark, monkeypatch, capsys, copies
):
    def build_and_explain(_spark, _label, build):
        (df := build()).explain()
        return df

    monkeypatch.setattr(exact_dedup, "checkpoint_result", build_and_explain)
    mark_exact_duplicates(create_corpus(spark, [*CASES, *enumerate(["copy"] * copies)]))
    plan = capsys.readouterr().out
    assert (
        re.findall(r"\bExchange (\w+)", plan) == ["rangepartitioning"]
        and "Python" not in plan
    )
