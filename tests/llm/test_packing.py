"""Tokenization tests against the reference tokenizer, and round-trip tests for sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from renewcast.llm.packing import ContextTiers, assemble_sequences, pack_documents
from renewcast.llm.tokens import ID_TYPE, Vocabulary, WordEncoder, extract_merge_ranks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
    read_document_rows,
)

FRAGMENTS = [
    *"ab Z'sté9.!\n\t\r\x0b\x1c\x85\xa0 　漢😀«…́",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(Vocabulary().definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_matches_full_text_tokenization(file):
    rng = random.Random(0)
    definition = Vocabulary(file).definition()
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=i % 14)) for i in range(20_000)),
    ]
    ranks = extract_merge_ranks(definition)
    assert bool(ranks) == file.startswith("byte_bpe")
    texts += [token.decode(errors="ignore") for token in ranks or ()]
    actual = WordEncoder(definition, ranks).encode(pa.array(texts))
    encode = Tokenizer.from_str(definition).encode
    for row_idx, text in enumerate(texts):
        assert (
            actual[row_idx].tolist() == encode(text or "", add_special_tokens=False).ids
        ), repr(text)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 1024) | st.integers(1, 200), max_size=80))
def test_only_last_window_in_shard_may_exceed_max_gap(lengths):
    tiers = ContextTiers()
    windows = list(tiers.pack(lengths))
    tokens = [
        (piece.item, piece.skip + i)
        for _, pieces in windows
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(tokens) == [
        (item, i) for item, size in enumerate(lengths) for i in range(size)
    ]
    gaps = [
        (size, size - sum(piece.length for piece in pieces)) for size, pieces in windows
    ]
    assert all(gap == 0 or (gap > 0 and size == 1024) for size, gap in gaps)
    assert all(gap <= tiers.max_gap for _, gap in gaps[:-1])


def test_fills_long_windows_with_unsplit_shorter_items():
    windows = ContextTiers().pack([700, 300, 24, 400, 112, 128])
    sizes = [(size, [piece.length for piece in pieces]) for size, pieces in windows]
    assert sizes == [(1024, [700, 300, 24]), (512, [400, 112]), (128, [128])]


def test_documents_round_trip_through_packed_sequences(spark, tables, ids_of):
    short_rows = [(5000 + i, generate_text(i, 5 + i % 90)) for i in range(600)]
    rows = [
        *read_document_rows(spark, tables),
        *short_rows,
        *enumerate(EDGE_CASE_TEXTS, 9000),
    ]
    packed_df = pack_documents(
        create_corpus(spark, rows),
        tiers=ContextTiers(step_tokens=4096, shard_items=300),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    tokens_by_doc = defaultdict(list)
    offsets = defaultdict(list)
    pieces = packed_df.orderBy("doc_id", "start").collect()
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)
        assert len(token_ids) == piece.capacity
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        offsets[piece.sequence_id].append(piece.offset)
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text in rows}
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)

    steps = defaultdict(list)
    for sequence_id, sequence in sorted(sequences.items()):
        assert sorted(offsets[sequence_id]) == list(
            accumulate(sequence.lengths[:-1], initial=0)
        )
        steps[sequence.step].append(
            (sequence.capacity, sum(size**2 for size in sequence.lengths))
        )
    capacities = [sequence.capacity for sequence in sequences.values()]
    assert len(set(capacities)) >= 3
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * sum(capacities)
    assert all(len({size for size, _ in step}) == 1 for step in steps.values())
    assert sum(sum(size for size, _ in step) != 4096 for step in steps.values()) <= 4
    assert all(
        max(step) <= min(next_step) for step, next_step in pairwise(steps.values())
    )


def test_packs_every_row_regardless_of_id_and_partitioning(spark, ids_of):
    single_partition, multi_partition = (
        pack_documents(create_corpus(spark, EDGE_CASE_ROWS, num_partitions)).collect()
        for num_partitions in (1, 5)
    )
    assert Counter(single_partition) == Counter(multi_partition)
    actual = Counter(
        (piece.doc_id, int(token_id))
        for piece in single_partition
        for token_id in np.frombuffer(piece.ids, ID_TYPE)
    )
    assert actual == Counter(
        (doc_id, token_id)
        for doc_id, text in EDGE_CASE_ROWS
        for token_id in ids_of(text)
    )


def test_steps_follow_custom_order_across_shards(spark):
    docs_df = create_corpus(
        spark, [(i, generate_text(i, 100 + i % 70)) for i in range(400)]
    )
    packed_df = pack_documents(
        docs_df, tiers=ContextTiers(shard_items=100), order=-docs_df.doc_id
    )
    longest_tier_pieces = (
        packed_df.filter("capacity = 1024").orderBy("step", "sequence_id").collect()
    )
    doc_id_buckets = [piece.doc_id // 100 for piece in longest_tier_pieces]
    assert doc_id_buckets == sorted(doc_id_buckets, reverse=True) and set(
        doc_id_buckets
    ) == {0, 1, 2, 3}
