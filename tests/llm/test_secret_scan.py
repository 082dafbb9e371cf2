"""Tests for secret scanning. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renewcast.llm import queries
from renewcast.llm.secret_scan import find_secrets, iter_window_entropies
from tests.llm.support import EDGE_CASE_ROWS, create_corpus, read_document_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
)
SECRET_EDGE_CASES = (
    '😀é PassWord\' : "0a1b2c3d4e5f6a7b8c" AKIAAKIA0000000000 AKIA0000000000000',
    "token=short token=token=1234567 secret=token: 123456789012 apikey =12345678901",
    "toKen=123456789012 ſecret=123456789012 0a1b2c3d4e5f6a7 0a1b2c3d4e5f6a7b",
    "0000000000000000apikey=aaaaaaaaaaaaaaaa",
)


def detect_secret_kinds(spark, texts, **options) -> list[list[str]]:
    rows = (
        find_secrets(create_corpus(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[secret.kind for secret in row.secrets] for row in rows]


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abcdef01", max_size=60), st.integers(1, 20))
def test_incremental_entropy_matches_per_window_computation(text, window_size):
    window_counts = (
        Counter(text[i : i + window_size]).values()
        for i in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in window_counts
    ]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-8
    )


def test_known_formats_match_reference_regexes(spark, tables, tmp_path):
    texts = [
        *(text for _, text in (*read_document_rows(spark, tables), *EDGE_CASE_ROWS)),
        *SECRET_EDGE_CASES,
    ]
    texts.append(f"{'filler ' * 100_000}{SECRET_EDGE_CASES[0]}")
    create_corpus(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(actual, texts, strict=True):
        matches = sorted(
            (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
            for rule_idx, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, _, span in matches]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        counts = Counter(rule_idx for _, rule_idx, _ in matches)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts[0],
            counts[1],
            counts[2],
        )
        assert [
            span for span in row.spans.split(",") if span and "entropy" not in span
        ] == expected_spans


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        f"{string.ascii_uppercase}234567",
        f"{string.ascii_letters}0123456789+/",
    ],
)
def test_detects_random_keys_of_unknown_format(spark, alphabet):
    rng = random.Random(0)
    texts = [f"use {''.join(rng.choices(alphabet, k=32))} here" for _ in range(300)]
    assert sum(
        len(kinds) == 1 for kinds in detect_secret_kinds(spark, texts)
    ) >= 0.95 * len(texts)


def test_sliding_window_detects_key_in_padding(spark):
    assert detect_secret_kinds(
        spark, [f"{'x' * 300}q7Zp0Lw9XcV2mB8nR4tKy1Hd{'x' * 300}"]
    ) == [["entropy_base64"]]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "3f2b8c1e-9a47-4d06-b5e3-7c1d0a9f8e62",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "/usr/lib64/python3/quickjump-wizard",
        string.ascii_letters + string.digits,
        "q7Zp0Lw9XcV2mB8nR4tKy1HdEXAMPLE",
    ]
    assert detect_secret_kinds(spark, [*false_positives, "token=EXAMPLE-EXAMPLE"]) == [
        []
    ] * 5 + [["assign"]]
    assert all(detect_secret_kinds(spark, false_positives, allow_list=()))


def test_edge_case_rows_pass_through(spark):
    actual = find_secrets(create_corpus(spark, EDGE_CASE_ROWS)).collect()
    assert [(row.doc_id, row.text) for row in actual] == list(EDGE_CASE_ROWS)
    assert [(row.doc_id, *secret) for row in actual for secret in row.secrets] == [
        (9006, "hex", 0, 3000)
    ]
