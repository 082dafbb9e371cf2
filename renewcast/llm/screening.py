"""Prune documents that provably have no near duplicate.

Most sketch segments occur only once in the corpus. A document with more of these unshared
("private") segments than the similarity threshold allows cannot have a near duplicate. Finding them
is the only step that shuffles data for every few shingles in the corpus, so segments are shuffled
in packed arrays, at 12 bytes per segment.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm import arrays
from renewcast.llm.arrays import Batches, Ragged
from renewcast.llm.checkpoints import checkpoint
from renewcast.llm.corpus import KEY_TYPE, document_key, text_bytes
from renewcast.llm.parity import BANDS_ABOVE, JaccardSimilarity
from renewcast.session import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 16 << 20
_SEGMENTS_PER_BLOCK = 1 << 20


def prefilter_shingle_sets(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's ``key``, ``size`` and ``shingles`` (null if it cannot have a match)."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            sets = similarity.shingle_sets(Ragged.of(batch["text"]))
            unshared = [
                batch[f"private_{band_offset}"].fill_null(0).to_numpy()
                for band_offset in BANDS_ABOVE
            ]
            thresholds = [
                similarity.needed(sets.sizes, band_offset)
                for band_offset in BANDS_ABOVE
            ]
            is_pruned = np.all(np.greater_equal(unshared, thresholds), axis=0)
            shingles = sets.to_binary().take(
                pa.array(np.arange(len(sets)), mask=is_pruned)
            )
            yield pa.record_batch(
                {"key": batch["key"], "size": sets.sizes, "shingles": shingles}
            )

    # Reserve the lowest bit of the tag for the band offset.
    tag = F.shiftleft(F.xxhash64("doc_id", "text"), 1).alias("tag")
    texts = docs.select(document_key(), tag, text_bytes())
    counts = checkpoint(
        _count_unshared_segments(texts.drop("key"), similarity), "private-segments"
    )
    joined = texts.join(counts.hint("shuffle_hash"), "tag", "left")
    return joined.mapInArrow(
        compute_shingles, f"key {KEY_TYPE}, size bigint, shingles binary"
    )


def _count_unshared_segments(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Count the segments that occur in no other row, per tag and band."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = max(num_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))

    def bucket_by_segment(batches: Batches) -> Batches:
        segments, tags = [], []
        for batch in arrays.split_batches(batches, "text"):
            sets = similarity.shingle_sets(Ragged.of(batch["text"]))
            for band_offset in BANDS_ABOVE:
                signatures, row_indices, _ = similarity.signatures(sets, band_offset)
                segments.append(signatures.values)
                tags.append(
                    np.repeat(
                        batch["tag"].to_numpy()[row_indices] + band_offset,
                        signatures.sizes,
                    )
                )
            if sum(map(len, segments)) >= _SEGMENTS_PER_BLOCK:
                yield _partition_segments(
                    np.concatenate(segments), np.concatenate(tags), num_buckets
                )
                segments, tags = [], []
        if segments:
            yield _partition_segments(
                np.concatenate(segments), np.concatenate(tags), num_buckets
            )

    def bucket_unshared_by_tag(bucket: pa.Table) -> pa.Table:
        segments = _unpack(bucket["segments"], np.uint32)
        order = _stable_argsort(segments)
        is_boundary = np.concatenate([[True], np.diff(segments[order]) != 0, [True]])
        tags = np.sort(
            _unpack(bucket["tags"], np.int64)[order[is_boundary[:-1] & is_boundary[1:]]]
        )
        return pa.table(_pack_by_bucket((tags >> 1) % num_buckets, tags=tags))

    def count_by_tag(bucket: pa.Table) -> pa.Table:
        tags, counts = np.unique(_unpack(bucket["tags"], np.int64), return_counts=True)
        doc_tags, doc_indices = np.unique(tags & ~1, return_inverse=True)
        unshared = np.zeros((len(BANDS_ABOVE), len(doc_tags)), np.int64)
        unshared[tags & 1, doc_indices] = counts
        return pa.table([doc_tags, *unshared], ["tag", "private_0", "private_1"])

    return (
        texts.mapInArrow(bucket_by_segment, "bucket int, segments binary, tags binary")
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(bucket_unshared_by_tag, "bucket int, tags binary")
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_by_tag, "tag bigint, private_0 bigint, private_1 bigint")
    )


def _partition_segments(
    segments: np.ndarray, tags: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a block of segments, dropping redundant copies to limit skew.

    Two copies are enough to show that a segment is shared. Within a bucket, segments are compared
    on 32 bits; a hash collision only means that fewer documents are pruned.
    """
    order = _stable_argsort(segments >> 32)
    sorted_segments = segments[order]
    keep_mask = np.ones(len(segments), bool)
    keep_mask[order[2:][sorted_segments[2:] == sorted_segments[:-2]]] = False
    segments = segments[keep_mask]
    bucket_ids = ((segments >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    return _pack_by_bucket(
        bucket_ids, segments=segments.astype(np.uint32), tags=tags[keep_mask]
    )


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values packed into a binary cell."""
    order = _stable_argsort(bucket_ids)
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    bounds = np.append(starts, len(order))
    packed = {
        name: Ragged(values[order], bounds).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **packed}
    )


def _unpack(packed: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.concatenate([Ragged.of(chunk, dtype).values for chunk in packed.chunks])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit keys, using NumPy's much faster plain integer sort."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    return (np.sort(packed) & 0xFFFFFFFF).view(np.int64)
