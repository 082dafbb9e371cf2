"""Tests for the parity-sketch Jaccard join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renewcast.llm import arrays
from renewcast.llm.arrays import Ragged
from renewcast.llm.components import connected_components
from renewcast.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from renewcast.llm.parity import BANDS_ABOVE, JaccardSimilarity, compute_folded_sketches
from renewcast.llm.screening import prefilter_shingle_sets
from renewcast.sources.storage import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    lower_ascii,
    generate_text,
    read_document_rows,
    split_words,
)
from tests.support import assert_same_rows


def find_connected_components(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def brute_force_jaccard_join(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    tokenized_texts = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    pairs = combinations(range(len(rows)), 2)
    clusters = find_connected_components(
        len(rows),
        (
            pair
            for pair in pairs
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    cluster_doc_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None), len(members))
        for row, shingles, doc_ids, members in zip(
            rows, shingle_sets, cluster_doc_ids, clusters
        )
    ]


def generate_borderline_rows() -> list[tuple]:
    """Generate edited copies around the threshold, a long similarity chain, and texts sharing a passage."""
    rng = random.Random(0)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 70)
    texts = []
    for i in range(60):
        words = base_text.split()
        for pos in rng.sample(range(len(words)), i % 6):
            words[pos] = f"edit{rng.randrange(2)}"
        texts.append(" ".join(words))
    texts += [" ".join(chain_words[pos : pos + 74]) for pos in range(0, 300, 10)]
    texts += [f"{generate_text(i + 10, 4 + i % 25)} {passage}" for i in range(75)]
    texts += [
        "a b c",
        "A  B\nC",
        "a b",
        "a b c d e f g",
        "a b c d e f g h",
        *[base_text.upper()] * 80,
    ]
    return list(zip(rng.sample(range(1000, 5000), len(texts)), texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 900),
    st.floats(0, 1),
    st.sampled_from([0.5, 0.75, 0.9, 1]),
    st.integers(0),
)
def test_sets_at_threshold_share_prefix_signature_in_any_order(
    overlap, split_ratio, threshold, seed
):
    similarity = JaccardSimilarity(threshold=threshold)
    diff_size = overlap * similarity.ratio[1] // similarity.ratio[0] - overlap
    hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + diff_size, dtype=np.uint64
    )
    num_left_only = round(diff_size * split_ratio)
    pair = sorted(
        [np.sort(hashes[: num_left_only + overlap]), np.sort(hashes[num_left_only:])],
        key=len,
    )
    sets = Ragged(
        np.concatenate(pair),
        arrays.sizes_to_offsets([len(shingles) for shingles in pair]),
    )

    def shares_signature(band_offset: int) -> bool:
        signatures = similarity.signatures(
            sets.rows(0, 1), band_offset
        ), similarity.signatures(sets.rows(1, 2), 0)
        num_shared = len(np.intersect1d(*(sig.values.values for sig in signatures)))
        return num_shared > 0 and all(
            sig.values.sizes[0] - num_shared < sig.needed[0] for sig in signatures
        )

    assert any(map(shares_signature, BANDS_ABOVE))
    assert (
        np.bitwise_count(np.bitwise_xor(*compute_folded_sketches(sets))).sum()
        <= diff_size
    )
    assert list(similarity.links(sets, np.arange(2))) == [(0, 1)]


def test_clusters_match_brute_force_on_sample_borderline_and_edge_case_rows(
    spark, tables
):
    rows = [
        *read_document_rows(spark, tables),
        *generate_borderline_rows(),
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(
        cluster_near_duplicates(create_corpus(spark, rows)),
        brute_force_jaccard_join(rows),
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 60)])
def test_finds_all_matches_across_candidate_blocks(spark, width, percent):
    rows = generate_borderline_rows()
    clusters_df = cluster_near_duplicates(
        create_corpus(spark, rows), JaccardSimilarity(width, percent / 100), 1000
    )
    assert_same_rows(clusters_df, brute_force_jaccard_join(rows, width, percent))


def test_prefilter_excludes_unrelated_documents(spark):
    rows = [(i, generate_text(i, 30 + 7 * i)) for i in range(50)] + [
        (50, generate_text(9, 95))
    ]
    candidates_df = prefilter_shingle_sets(
        create_corpus(spark, rows), JaccardSimilarity()
    ).filter("shingles IS NOT NULL")
    assert {row.key.doc_id for row in candidates_df.collect()} == {9, 50}


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, ""),
        (6, None),
    ]
    assert_same_rows(
        drop_near_duplicates(create_corpus(spark, rows)), [rows[1], *rows[4:]]
    )


def test_connected_components_across_many_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 399), rng.randrange(300, 399)) for _ in range(60)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task=90
    )
    roots = enumerate(map(min, find_connected_components(501, edges)))
    assert_same_rows(
        components_df, [(node, root) for node, root in roots if node != root]
    )
