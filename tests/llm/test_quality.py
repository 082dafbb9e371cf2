"""Tests for the quality rules and for both models' optimality conditions and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from renewcast.llm import queries
from renewcast.llm.corpus import read_corpus_table
from renewcast.llm.quality_classifier import (
    NaiveBayesSvm,
    score_quality,
    train_quality_classifier,
)
from renewcast.llm.quality_rules import (
    STATISTIC_COLUMNS,
    LogisticRegression,
    apply_quality_rules,
    train_quality_model,
)
from renewcast.llm.text_model import (
    Training,
    dual_coordinate_descent,
    fit_platt_scaling,
)
from renewcast.sources.storage import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    read_document_rows,
    split_words,
)
from tests.support import assert_same_rows, data_dir


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


@pytest.fixture
def problem():
    """Return a design matrix with a trailing intercept column, noisy +1/-1 labels, and sparse rows."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(150, 6)) / 3
    labels = np.sign(features @ rng.normal(size=6) + rng.normal(0.2, 0.3, 150))
    return (
        np.column_stack([features, np.ones(150)]),
        labels,
        [(np.arange(6), row) for row in features],
    )


def test_svm_weights_locally_minimise_hinge_loss(problem):
    design_matrix, labels, sparse_rows = problem
    weights = dual_coordinate_descent(
        sparse_rows, labels, 6, NaiveBayesSvm(cost=1).best_dual
    )
    candidates = np.vstack(
        [weights, weights + np.random.default_rng(1).normal(0, 0.05, (2000, 7))]
    )
    losses = (candidates**2).sum(axis=1) / 2 + np.maximum(
        0, 1 - candidates @ design_matrix.T * labels
    ).sum(axis=1)
    assert losses[0] <= losses.min() * 1.001


def test_log_loss_gradient_is_zero_at_fitted_weights(problem):
    design_matrix, labels, sparse_rows = problem
    weights = LogisticRegression(cost=2)(sparse_rows, labels, 6)
    residuals = labels / (1 + np.exp(labels * (design_matrix @ weights)))
    assert weights == pytest.approx(2 * residuals @ design_matrix, abs=0.1)


def test_log_count_ratios():
    rows = [(np.array(columns), None) for columns in ([0, 1], [0], [1, 2])]
    ratios = NaiveBayesSvm().log_count_ratios(rows, np.array([1, 1, -1]), 4)
    assert np.exp(ratios) == pytest.approx(
        [3 / 6 * 5 / 1, 2 / 6 * 5 / 2, 1 / 6 * 5 / 2, 1]
    )


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    labels = rng.random(50_000) < 1 / (1 + np.exp(1 - 3 * margins))
    assert fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.1)
    assert fit_platt_scaling(np.zeros(0), np.zeros(0)) == (1, 0)


@pytest.mark.parametrize(
    ("query", "verdict", "probability"),
    [
        (queries.quality_classifier, "predicted", "score"),
        (queries.quality_rules, "kept", "probability"),
    ],
)
def test_accuracy_on_held_out_labels(spark, query, verdict, probability):
    corpus_dir = data_dir("sf0.01")
    labels_df = read_corpus_table(spark, corpus_dir, "labels").filter(
        queries.is_held_out()
    )
    rows = query(spark, corpus_dir).join(labels_df, "doc_id").collect()
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        assert (
            np.mean([row[verdict] == label for row in rows if row.quality == label])
            >= min_recall
        )
    passing_rows = [row for row in rows if not row.asDict().get("base_failed")]
    assert (
        np.mean([(row[probability] - row.quality) ** 2 for row in passing_rows]) < 0.03
    )


def test_sharded_training_uses_full_texts_and_handles_edge_case_rows_and_labels(spark):
    def make_text(doc_id: int) -> str:
        return f"{generate_text(doc_id, 60)} {generate_text(-doc_id, 60) if doc_id % 2 else 'BUY!! NOW!! ' * 30}"

    docs_df = create_corpus(
        spark, [*((i, make_text(i)) for i in range(1, 200)), *EDGE_CASE_ROWS]
    )
    labels = [
        *((i, i % 2) for i in range(1, 150)),
        (1, 0),
        (2, None),
        (None, 1),
        (777, 0),
    ]
    labels += [(9000, 0), (9100, 1), (9100, 1)]
    training = Training(max_rows=120, shard_bytes=20_000)
    model = train_quality_classifier(
        docs_df, create_labels_df(spark, labels), training=training
    )
    scores = dict(score_quality(docs_df, model).select("doc_id", "score").collect())
    assert all((scores[i] > 0.5) == i % 2 for i in range(150, 200))
    assert scores[9000] == scores[9001] and all(
        0 <= score <= 1 for score in scores.values()
    )


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    repeat_counts = len(lines) - len(set(lines)), len(repeated_positions)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        *repeat_counts,
        failed,
        not failed,
    )


def test_statistics_and_base_rules_match_reference_without_labels(spark, tables):
    phrase = generate_text(1, 15)
    boundary_texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        *(f"{phrase} {generate_text(3, gap)} {phrase}" for gap in (69, 70)),
    ]
    rows = [
        *read_document_rows(spark, tables),
        *EDGE_CASE_ROWS,
        *enumerate(boundary_texts, 7000),
    ]
    docs_df = create_corpus(spark, rows)
    result_df = apply_quality_rules(
        docs_df, train_quality_model(docs_df, create_labels_df(spark, []))
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(
        result_df.select("doc_id", *STATISTIC_COLUMNS, "base_failed", "kept"), expected
    )
    assert [row[-1] for row in expected[-4:]] == [False, True, False, True]
