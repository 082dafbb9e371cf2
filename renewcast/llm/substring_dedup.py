"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima.
Boundaries depend only on nearby bytes, so a passage splits into the same chunks regardless of its
position or of insertions before it. Chunks are matched by their digests.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.llm import arrays
from renewcast.llm.arrays import Batches, Ragged
from renewcast.llm.checkpoints import checkpoint, checkpoint_result
from renewcast.llm.corpus import KEY_TYPE, document_key, text_bytes
from renewcast.llm.salting import salted_join
from renewcast.llm.spans import (
    Span,
    merge_spans,
    remove_spans,
    find_duplicate_chunks,
    find_duplicate_digests,
)

# One random 16-bit value per byte. Each step shifts the hash by one bit, so it spans 16 bytes.
GEAR_TABLE = arrays.mix64(np.arange(256)).astype(np.uint16)
GEAR_WINDOW_BYTES = 16

_SPACE = re.compile(rb"\s")
_MAX_WORD_BYTES = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks average ``2 * radius + 1`` bytes. Text with no natural boundary, such as a single
    repeated character, is split every ``max_bytes``."""

    radius: int = 20
    max_bytes: int = 256

    def __post_init__(self):
        if not 4 <= self.radius < self.max_bytes:
            raise ValueError("The radius must be at least 4 and less than max_bytes")

    def cuts(self, texts: Ragged) -> np.ndarray:
        """Return the chunk boundaries as offsets into the batch, never splitting a character."""
        minima = arrays.find_local_minima(gear_hashes(texts.values), self.radius)
        minima = arrays.filter_cuts_within_rows(
            minima, texts.bounds, self.radius + GEAR_WINDOW_BYTES, self.radius + 1
        )
        boundaries = np.sort(np.concatenate([minima, texts.bounds]))
        chunk_indices, part_indices = arrays.enumerate_rows(
            -(-np.diff(boundaries) // self.max_bytes)
        )
        starts = boundaries[chunk_indices] + part_indices * self.max_bytes
        for _ in range(3):
            starts -= arrays.is_continuation(texts.values[starts]) & (starts > 0)
        boundaries = np.sort(np.concatenate([starts, texts.bounds]))
        return boundaries[np.diff(boundaries, prepend=-1) > 0]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, in four doubling steps."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def remove_repeated_substrings(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    min_words: int = 50,
    min_bytes: int = 600,
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence in the corpus.

    A chunk is a duplicate if its 128-bit digest occurs earlier, ordered by ``doc_id`` and offset.
    The ends of a passage share chunks with the surrounding text, so each run of duplicate chunks is
    extended while its bytes match those around the first occurrence. It is then trimmed to whole
    words and removed if it reaches ``min_words`` or, for scripts without spaces, ``min_bytes``.

    Returns every row with its updated ``text``, plus ``removed`` and ``removed_chars`` as in
    :func:`renewcast.llm.spans.remove_spans`. Null and empty texts are unchanged, and texts of any
    length are processed in full. Ties on ``doc_id`` are broken by the text hash; duplicate rows
    count as one document and all get the same result. Other columns are preserved unless an output
    column has the same name. Empty input gives empty output.
    """

    def find_boundaries() -> DataFrame:
        chunks = checkpoint(_chunk_documents(docs, chunking), "chunks")
        return _find_run_boundaries(
            find_duplicate_chunks(chunks, find_duplicate_digests(chunks)), chunking
        )

    def build_marks() -> DataFrame:
        return _with_contexts(
            checkpoint_result(docs.sparkSession, "run-edges", find_boundaries), docs
        )

    def select_spans(text: bytes, boundaries: list[dict]) -> Iterator[Span]:
        for span in merge_spans(
            _extend_span(text, *pair) for pair in batched(boundaries, 2)
        ):
            start, end = _trim_span(text, *span)
            if end - start >= min_bytes or len(text[start:end].split()) >= min_words:
                yield start, end

    if min(min_words, min_bytes) < 1:
        raise ValueError("A passage has at least one word and one byte")
    marks = checkpoint_result(docs.sparkSession, "repeated-passages", build_marks)
    return remove_spans(docs, marks, select_spans)


def _chunk_documents(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each chunk's byte range and two independent hashes, one a proxy for its content."""

    def split_into_chunks(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            texts = Ragged.of(batch["text"])
            boundaries = chunking.cuts(texts)
            starts, ends = boundaries[:-1], boundaries[1:]
            row_indices = np.searchsorted(texts.bounds, starts, side="right") - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "start": (starts - texts.bounds[row_indices]).astype(np.int32),
                    "end": (ends - texts.bounds[row_indices]).astype(np.int32),
                    "digest": arrays.hash_spans(
                        texts.values, starts, ends, seed=1
                    ).view(np.int64),
                    "content": arrays.hash_spans(
                        texts.values, starts, ends, seed=2
                    ).view(np.int64),
                }
            )

    fields = "start int, end int, digest bigint, content bigint"
    return docs.select(document_key(), text_bytes()).mapInArrow(
        split_into_chunks, f"key {KEY_TYPE}, {fields}"
    )


def _find_run_boundaries(
    duplicate_chunks: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return the start and end offsets (``at``) of each run of duplicate chunks, each with a
    ``source``: the adjacent byte range at the boundary chunk's first occurrence."""
    window = Window.partitionBy("key").orderBy("start")
    context_bytes = chunking.max_bytes
    start = F.col("first.start")
    end = F.col("first.end")

    def build_boundary(
        offset_col: str, neighbour: Column, lower: Column, upper: Column
    ) -> Column:
        source = F.struct(
            "first.key", lower.alias("start"), (upper - lower).alias("size")
        )
        is_boundary = ~neighbour.over(window).eqNullSafe(F.col(offset_col))
        return F.when(
            is_boundary, F.struct(F.col(offset_col).alias("at"), source.alias("source"))
        )

    boundaries = F.array(
        build_boundary(
            "start", F.lag("end"), F.greatest(start - context_bytes, F.lit(0)), start
        ),
        build_boundary("end", F.lead("start"), end, end + context_bytes),
    )
    with_boundaries = duplicate_chunks.distinct().select(
        "key", boundaries.alias("edges")
    )
    return with_boundaries.select("key", F.inline("edges")).dropna(subset="at")


def _with_contexts(boundaries: DataFrame, docs: DataFrame) -> DataFrame:
    """Collect each document's sorted run boundaries and their source bytes into ``marks``.

    Each list has at most two entries per chunk of one text, however many documents duplicate it.
    """
    requests = (
        boundaries.groupBy("source").count().groupBy(F.col("source.key").alias("key"))
    )
    requests = requests.agg(F.collect_list(F.struct("source", "count")).alias("asked"))
    texts = docs.select(document_key(), text_bytes()).join(
        requests.hint("shuffle_hash"), "key"
    )
    contexts = texts.select("text", F.inline("asked")).selectExpr(
        "source", "count", "substring(text, source.start + 1, source.size) AS context"
    )
    joined = salted_join(
        boundaries, checkpoint(contexts.distinct(), "contexts"), "source", "key"
    )
    marks = F.sort_array(F.collect_list(F.struct("at", "context")))
    return joined.groupBy("key").agg(marks.alias("marks"))


def _extend_span(text: bytes, start_mark: dict, end_mark: dict) -> Span:
    """Extend a span in both directions while its bytes match the context at each boundary."""
    (start, before), (end, after) = start_mark.values(), end_mark.values()
    start -= len(
        commonprefix([text[max(start - len(before), 0) : start][::-1], before[::-1]])
    )
    return start, end + len(commonprefix([text[end : end + len(after)], after]))


def _trim_span(text: bytes, start: int, end: int) -> Span:
    """Trim a span to word boundaries, or to character boundaries if no whitespace is nearby."""
    if start and (
        space := _SPACE.search(text, start - 1, min(start + _MAX_WORD_BYTES, end))
    ):
        start = space.end()
    if end < len(text):
        spaces = _SPACE.finditer(text, max(start, end - _MAX_WORD_BYTES), end + 1)
        end = max((space.start() for space in spaces), default=end)
    while start < end and arrays.is_continuation(text[start]):
        start += 1
    while start < end < len(text) and arrays.is_continuation(text[end]):
        end -= 1
    return start, end
