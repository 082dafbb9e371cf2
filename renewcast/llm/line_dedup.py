"""Corpus-wide deduplication of multi-line blocks, such as footers and copied sections.

A rolling hash is computed over each text's line hashes, and its values are counted across the
corpus. Each run of duplicate windows is removed as one span, so a repeated block is removed in
full regardless of the surrounding lines.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm import arrays
from renewcast.llm.arrays import Batches, Ragged
from renewcast.llm.checkpoints import checkpoint_result
from renewcast.llm.corpus import KEY_TYPE, document_key
from renewcast.llm.prefilter import bloom_prefilter
from renewcast.llm.spans import (
    merge_spans,
    remove_spans,
    find_duplicate_chunks,
    find_duplicate_digests,
)


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove each block of ``min_lines`` or more lines that also occurs earlier in the corpus.

    Digests only identify candidates: a block is removed if it is byte-identical to one that ends
    before it, ordered by ``doc_id`` and then offset. A missing trailing newline is ignored. A
    single line repeated in different contexts is not a block and is kept. Blank lines are not
    counted: they are kept or removed with the preceding line, or with the text's first non-blank
    line if there is none.

    Returns every row with its updated ``text``, plus ``removed`` and ``removed_chars`` as in
    :func:`renewcast.llm.spans.remove_spans`. Null and blank texts are unchanged, and long texts
    are not truncated. Ties on ``doc_id`` are broken by text hash; duplicate rows count as one
    document and all get the same result. Other columns pass through unless an output column has
    the same name, and empty input returns no rows.
    """
    window_size = max(min_lines, 1)

    def find_duplicate_spans() -> DataFrame:
        digests = find_duplicate_digests(_digests(docs, window_size))
        duplicates = find_duplicate_chunks(
            bloom_prefilter(_windows(docs, window_size), digests, "digest"), digests
        )
        # In a run of identical lines a window can overlap its first occurrence, which must be
        # kept intact.
        duplicates = duplicates.filter("first.key != key OR first.end <= start")
        return duplicates.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("marks")
        )

    duplicate_spans = checkpoint_result(
        docs.sparkSession, "repeated-lines", find_duplicate_spans
    )
    return remove_spans(
        docs,
        duplicate_spans,
        lambda _, spans: merge_spans((s["start"], s["end"]) for s in spans),
    )


def extract_line_windows(
    texts: Ragged, window_size: int
) -> dict[str, np.ndarray | pa.Array]:
    """Return ``row``, ``digest`` and ``content`` for each sliding window of ``window_size`` lines.

    The byte range from ``start`` to ``end`` within the text includes the window's attached blank
    lines. Every text in the batch must end with a newline.
    """
    starts, ends = _find_line_spans(texts)
    hashes = _rolling_hashes(texts, starts, ends, window_size)
    row, window_idx = arrays.enumerate_rows(hashes.sizes)
    first_line = starts.bounds[row] + window_idx
    text_offset = texts.bounds[row]
    next_line_start = np.append(starts.values, len(texts.values))[
        first_line + window_size
    ]
    data = texts.values.tobytes()
    spans = zip(
        starts.values[first_line].tolist(), ends[first_line + window_size - 1].tolist()
    )
    return {
        "row": row,
        "start": np.where(window_idx > 0, starts.values[first_line] - text_offset, 0),
        "end": np.minimum(next_line_start, texts.bounds[row + 1]) - text_offset,
        "digest": hashes.values.view(np.int64),
        "content": pa.array([data[start:end] for start, end in spans], pa.binary()),
    }


def _find_line_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of non-blank lines."""
    ends = np.flatnonzero(texts.values == ord("\n")) + 1
    starts = np.concatenate([[0], ends[:-1]])
    non_blank = np.logical_or.reduceat(~arrays.is_space(texts.values), starts)
    return (
        Ragged(starts[non_blank], np.searchsorted(starts[non_blank], texts.bounds)),
        ends[non_blank],
    )


def _rolling_hashes(
    texts: Ragged, starts: Ragged, ends: np.ndarray, window_size: int
) -> Ragged:
    line_hashes = arrays.hash_spans(texts.values, starts.values, ends)
    return arrays.hash_ngrams(Ragged(line_hashes, starts.bounds), window_size)


def _select_terminated_texts(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    terminated = F.when(text.endswith("\n"), text).otherwise(
        F.concat(text, F.lit("\n"))
    )
    return docs.filter(text != "").select(
        document_key(), terminated.cast("binary").alias("text")
    )


def _digests(docs: DataFrame, window_size: int) -> DataFrame:
    """Return only the digest of each window, which is enough to count occurrences."""

    def hash_windows(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            texts = Ragged.of(batch["text"])
            hashes = _rolling_hashes(texts, *_find_line_spans(texts), window_size)
            yield pa.record_batch({"digest": hashes.values.view(np.int64)})

    return (
        _select_terminated_texts(docs)
        .select("text")
        .mapInArrow(hash_windows, "digest bigint")
    )


def _windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's byte range, digest and newline-terminated content."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            windows = extract_line_windows(Ragged.of(batch["text"]), window_size)
            keys = batch["key"].take(windows.pop("row"))
            yield pa.record_batch({"key": keys, **windows})

    window_schema = "start bigint, end bigint, digest bigint, content binary"
    return _select_terminated_texts(docs).mapInArrow(
        extract_windows, f"key {KEY_TYPE}, {window_schema}"
    )
