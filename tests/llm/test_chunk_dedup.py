"""Tests for substring and line-block deduplication."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from renewcast.llm import line_dedup
from renewcast.llm.arrays import Ragged
from renewcast.llm.line_dedup import extract_line_windows, remove_repeated_lines
from renewcast.llm.substring_dedup import (
    GEAR_TABLE,
    ChunkingConfig,
    gear_hashes,
    remove_repeated_substrings,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
    read_document_rows,
    split_words,
)


def byte_chunks(*texts: str | None) -> list[bytes]:
    batch = Ragged.of(pa.array(texts, pa.string()))
    return [
        batch.values[start:end].tobytes()
        for start, end in pairwise(ChunkingConfig().cuts(batch))
    ]


def line_chunks(*texts: str) -> list[str]:
    batch = Ragged.of(pa.array([text.removesuffix("\n") + "\n" for text in texts]))
    return [
        content.decode()
        for content in extract_line_windows(batch, 2)["content"].to_pylist()
    ]


def without(text: str, spans) -> str:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def test_gear_hash_matches_recurrence():
    data = generate_text(1, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_respect_character_boundaries_and_are_batch_independent():
    chunks = byte_chunks(*EDGE_CASE_TEXTS)
    assert chunks == [chunk for text in EDGE_CASE_TEXTS for chunk in byte_chunks(text)]
    assert "".join(chunk.decode() for chunk in chunks) == "".join(
        filter(None, EDGE_CASE_TEXTS)
    )
    assert max(map(len, chunks)) <= ChunkingConfig().max_bytes + 3


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    changed = set(byte_chunks(text)) - set(byte_chunks(f"{text[:500]}XY{text[500:]}"))
    assert 1 <= len(changed) <= 3


def test_removes_fifty_word_passages_after_first_occurrence(spark):
    passages = [generate_text(1000 + i, 50 if i % 3 else 45) for i in range(150)]
    rows = [
        (i, f"{generate_text(i, 30)} {passages[i % 150]} {generate_text(500 + i, 30)}")
        for i in range(300)
    ]
    for row in remove_repeated_substrings(create_corpus(spark, rows)).collect():
        original = rows[row.doc_id][1]
        assert row.text == without(original, row.removed)
        assert row.removed_chars == len(original) - len(row.text)
        assert len(row.removed) == (row.doc_id >= 150 and row.doc_id % 3 > 0)
        assert set(split_words(row.text)) <= set(split_words(original))
        for start, end in row.removed:
            assert (
                passages[row.doc_id - 150]
                in original[start:end]
                in rows[row.doc_id - 150][1]
            )


def test_keeps_one_copy_of_frequent_passage(spark):
    passage = generate_text(3, 80)
    rows = [
        (None, passage),
        *((i, f"{generate_text(i + 10, 9)} {i} {passage}") for i in range(400)),
    ]
    deduped = remove_repeated_substrings(create_corpus(spark, rows)).collect()
    expected = {
        doc_id: text if doc_id == 0 else text.removesuffix(passage)
        for doc_id, text in rows
    }
    assert {row.doc_id: row.text for row in deduped} == expected


def test_removes_passages_without_spaces_at_character_boundaries(spark):
    passage = "".join(chr(0x4E00 + i * i % 9973) for i in range(300))
    deduped_df = remove_repeated_substrings(
        create_corpus(spark, [(1, f"é{passage}é"), (2, f"©{passage}è")])
    )
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == [
        f"é{passage}é",
        "©è",
    ]


def test_substring_dedup_removes_only_intra_document_repeats_from_edge_cases(spark):
    deduped = remove_repeated_substrings(create_corpus(spark, EDGE_CASE_ROWS)).collect()
    shortened = {row.doc_id: row.text for row in deduped if row.removed}
    assert shortened.keys() == {9005, 9006} and 0 < len(shortened[9006]) < 600
    unchanged = [(row.doc_id, row.text) for row in deduped if not row.removed]
    assert sorted(map(repr, unchanged)) == sorted(
        repr(row) for row in EDGE_CASE_ROWS if row[0] not in shortened
    )


def test_line_chunks_are_multiline_and_shift_invariant():
    text = generate_text(4, 3000, 6)
    chunks = line_chunks(text)
    assert chunks == [
        f"{line}\n{next_line}\n" for line, next_line in pairwise(text.split("\n"))
    ]
    assert chunks == line_chunks(f"a new line\n{text}")[1:]
    edge_cases = [text for text in EDGE_CASE_TEXTS if text]
    assert line_chunks(*edge_cases) == [
        chunk for edge_case in edge_cases for chunk in line_chunks(edge_case)
    ]


def reference_line_dedup(
    rows: list[tuple], min_lines: int = 2
) -> dict[int, str | None]:
    first_seen, texts = {}, {}
    for doc_id, text in sorted(rows):
        lines = re.findall(r".*\n|.+", text or "")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        bounds, removed_indices = [0, *nonblank_indices[1:], len(lines)], set()
        for block_idx, (first, last) in enumerate(
            zip(nonblank_indices, nonblank_indices[min_lines - 1 :])
        ):
            block = "".join(lines[first : last + 1]).removesuffix("\n")
            if first_seen.setdefault(block, (doc_id, last)) < (doc_id, first):
                removed_indices.update(
                    range(bounds[block_idx], bounds[block_idx + min_lines])
                )
        texts[doc_id] = text and "".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return texts


def test_removes_duplicate_line_blocks_regardless_of_surrounding_text(spark):
    rows, expected = [], {}
    for i in range(180):
        num_lines = (1, 2, 3, 4, 5, 20)[i % 6]
        prefix = generate_text(i, 5 + i % 23, 5)
        suffix = generate_text(500 + i, 5 + i % 19, 5)
        text = f"{prefix}\n{generate_text(1000 + i % 60, 5 * num_lines, 5)}\n{suffix}"
        rows.append((i, text))
        expected[i] = f"{prefix}\n{suffix}" if i >= 60 and num_lines > 1 else text
    deduped = remove_repeated_lines(create_corpus(spark, rows)).collect()
    assert (
        {row.doc_id: row.text for row in deduped}
        == expected
        == reference_line_dedup(rows)
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_line_dedup_matches_reference_for_overlapping_blocks_and_blank_lines(
    spark, min_lines
):
    rng = random.Random(0)
    lines = ["", " \r", *"abcdefghijklmnopqré"]
    rows = [(i, "\n".join(rng.choices(lines, k=i % 12))) for i in range(200)]
    rows += [(200, "x\n" * 3), (201, "y\n" * 9)]
    deduped = remove_repeated_lines(
        create_corpus(spark, rows), min_lines=min_lines
    ).collect()
    texts = {row.doc_id: row.text for row in deduped}
    assert texts == reference_line_dedup(rows, min_lines)
    assert (texts[200], texts[201]) == ("x\n" * 3, "y\n" * min_lines)
    assert all(row.text == without(rows[row.doc_id][1], row.removed) for row in deduped)


def test_line_dedup_matches_reference(spark, tables):
    footer = generate_text(5, 100, 5)
    footer_rows = [
        (5000 + i, f"{generate_text(i + 200, i % 30, 4)}\n{footer}") for i in range(200)
    ]
    rows = [
        *read_document_rows(spark, tables),
        *footer_rows,
        *enumerate(EDGE_CASE_TEXTS, 9000),
    ]
    rows += [(9500, f"{footer}\n" * 3)]
    deduped = {
        row.doc_id: row.text
        for row in remove_repeated_lines(create_corpus(spark, rows)).collect()
    }
    assert deduped == reference_line_dedup(rows)
    footer_line = footer.split("\n")[10]
    assert [
        doc_id for doc_id, text in deduped.items() if text and footer_line in text
    ] == [5000]


def test_line_dedup_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    def with_collisions(hash_fn):
        return lambda *args: hash_fn(*args).withColumn(
            "digest", F.pmod("digest", F.lit(2))
        )

    for name in ("_digests", "_windows"):
        monkeypatch.setattr(
            line_dedup, name, with_collisions(getattr(line_dedup, name))
        )
    rows = [(i, generate_text(i % 20, 60, 5)) for i in range(30)]
    deduped = remove_repeated_lines(create_corpus(spark, rows)).collect()
    assert {row.doc_id: row.text for row in deduped} == dict(rows) | dict.fromkeys(
        range(20, 30), ""
    )


def test_line_dedup_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    block = "first line\nsecond line"
    rows = [*EDGE_CASE_ROWS, (None, block), (3, block), (3, block), (4, "first line")]
    deduped = remove_repeated_lines(create_corpus(spark, rows)).collect()
    assert len(deduped) == len(rows)
    assert [(row.doc_id, row.text) for row in deduped if row.removed] == [(None, "")]
