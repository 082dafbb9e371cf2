"""Find duplicate chunks and remove spans from documents."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from renewcast.llm.checkpoints import checkpoint
from renewcast.llm.corpus import document_key, unpack_row, pack_row
from renewcast.llm.salting import salted_join
from renewcast.operators.columns import with_columns_computed_once

Span = tuple[int, int]

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "removed": _SPANS_TYPE, "removed_chars": pa.int64()}
)


def find_duplicate_digests(chunks: DataFrame) -> DataFrame:
    """Return a checkpointed table of each duplicate chunk ``digest`` and its ``count``."""
    return checkpoint(
        chunks.groupBy("digest").count().filter("count > 1"), "shared-digests"
    )


def find_duplicate_chunks(chunks: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Return chunks whose ``content`` occurs earlier in the corpus, with its ``first`` location.

    Each chunk has its document's ``key``, ``start`` and ``end`` offsets, and a 64-bit ``digest`` of
    its content. Only chunks with a digest from :func:`find_duplicate_digests` are compared.
    """
    location = F.struct("key", "start", "end")
    candidates = salted_join(chunks, duplicate_digests, "digest", location)
    candidates = checkpoint(candidates.drop("count"), "candidate-chunks")

    candidates = candidates.withColumn("content", F.struct("digest", "content"))
    first_chunks = candidates.groupBy("content").agg(
        F.min(location).alias("first"), F.count("*").alias("count")
    )
    joined = salted_join(
        candidates, checkpoint(first_chunks, "first-chunks"), "content", location
    )
    return joined.filter(location != F.col("first")).select(
        "key", "start", "end", "first"
    )


def remove_spans(
    docs: DataFrame,
    marks: DataFrame,
    select_spans: Callable[[bytes, list[dict]], Iterable[Span]],
) -> DataFrame:
    """Remove byte ranges from the documents listed in a table of ``key`` and ``marks``.

    ``select_spans`` maps a text and its marks to sorted, non-overlapping ranges. Adds ``removed``,
    those ranges as end-exclusive code point offsets into the original text, and ``removed_chars``,
    their total length.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def rewrite_texts(texts: pa.Array, mark_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), mark_lists)
        results = [
            (
                _remove_text_spans(text, select_spans(text, row_marks.as_py()))
                if text
                else None
            )
            for text, row_marks in rows
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    joined = pack_row(docs, document_key()).join(
        marks.hint("shuffle_hash"), "key", "left"
    )
    text = F.col("row.text")
    result = F.col("rewritten")
    rewritten = rewrite_texts(
        F.when(F.col("marks").isNotNull(), text.cast("binary")), "marks"
    )
    # Evaluate the UDF once, or a downstream filter would rerun it in a second Python worker per
    # task. Executors keep those workers, and their memory, through all later stages.
    return unpack_row(
        with_columns_computed_once(joined, {"rewritten": rewritten}),
        text=F.coalesce(result["text"].cast("string"), text),
        removed=F.coalesce(result["removed"], F.array()),
        removed_chars=F.coalesce(result["removed_chars"], F.lit(0)),
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that are adjacent or overlapping."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_text_spans(text: bytes, spans: Iterable[Span]) -> dict:
    parts = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for start, end in spans:
        parts.append(text[byte_offset:start])
        char_start = char_offset + len(parts[-1].decode(errors="replace"))
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        removed.append({"start": char_start, "end": char_offset})
    total = sum(span["end"] - span["start"] for span in removed)
    return {
        "text": b"".join([*parts, text[byte_offset:]]),
        "removed": removed,
        "removed_chars": total,
    }
