"""Vectorised NumPy operations on batches of texts, for use on executors.

A batch is a :class:`Ragged` array of bytes with one row per text. Words, shingles and hashes are
ragged arrays over the same rows, so no operation loops over characters or words in Python.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Per-row overhead that bounds the row count of a slice even when its texts are empty.
_ROW_BYTES = 256

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype=np.uint8) -> "Ragged":
        """Create a view of an Arrow string or binary column, treating nulls as empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def rows(self, start: int, end: int) -> "Ragged":
        """Return a view of the rows in ``[start, end)``."""
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Return the same rows with only the values where ``mask`` is true."""
        return Ragged(self.values[mask], sizes_to_offsets(self.count(mask)))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_rows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within that row, given the row sizes."""
    bounds = sizes_to_offsets(sizes)
    positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    return np.repeat(np.arange(len(sizes)), sizes), positions


def iter_row_slices(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole rows, about ``target_bytes`` each, to bound memory usage."""
    if len(column):
        slice_ids = (
            sizes_to_offsets(Ragged.of(column).sizes + _ROW_BYTES)[:-1] // target_bytes
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(),
            len(column),
        ]
        yield from (slice(*span) for span in pairwise(boundaries))


def split_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``target_bytes`` in ``column``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch[column], target_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = np.maximum((ends - starts + 7) >> 3, 1)
    span_idx, block_idx = enumerate_rows(block_counts)
    offsets = starts[span_idx] + 8 * block_idx
    values = (
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)]
    )
    salts = mix64(np.arange(block_counts.max(initial=0)) + (seed << 32))
    sums = np.add.reduceat(
        mix64(values ^ salts[block_idx]), sizes_to_offsets(block_counts)[:-1]
    )
    return mix64(sums + (ends - starts).view(np.uint64))


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    is_upper = is_between(texts.values, "A", "Z").view(np.uint8)
    return Ragged(texts.values + is_upper * np.uint8(32), texts.bounds)


def find_word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of whitespace-delimited words."""
    non_space = ~is_space(texts.values)
    mid_word = np.zeros(len(non_space) + 1, bool)
    mid_word[1:-1] = non_space[1:] & non_space[:-1]
    mid_word[texts.bounds] = False
    starts = np.flatnonzero(non_space & ~mid_word[:-1])
    ends = np.flatnonzero(non_space & ~mid_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), ends


def hash_words(texts: Ragged) -> Ragged:
    """Hash each whitespace-delimited word."""
    starts, ends = find_word_spans(texts)
    return Ragged(hash_spans(texts.values, starts.values, ends), starts.bounds)


def hash_ngrams(tokens: Ragged, width: int, keep_short: bool = False) -> Ragged:
    """Hash each n-gram of ``width`` tokens within a row, preserving order.

    With ``keep_short``, a non-empty row with fewer than ``width`` tokens yields one n-gram.
    """
    padded = np.insert(tokens.values, np.repeat(tokens.bounds[1:], width - 1), 0)
    num_windows = len(padded) - width + 1
    rolling_hashes = padded[:num_windows].astype(np.uint64)
    for offset in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + num_windows]
    sizes = np.maximum(
        tokens.sizes - width + 1, np.minimum(tokens.sizes, int(keep_short))
    )
    run_lengths = np.column_stack([sizes, tokens.sizes + width - 1 - sizes]).ravel()
    is_valid = np.repeat(np.tile([True, False], len(tokens)), run_lengths)[:num_windows]
    return Ragged(mix64(rolling_hashes[is_valid]), sizes_to_offsets(sizes))


def find_local_minima(hashes: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices of hashes < the previous ``radius`` hashes and <= the next ``radius``.

    Minima are more than ``radius`` apart, ``2 * radius + 1`` on average. Each depends only on
    its local window, so they shift with the content when data is inserted elsewhere.
    """
    if len(hashes) <= 2 * radius:
        return np.zeros(0, np.int64)
    window_min, window_size = hashes, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    inner = hashes[radius:-radius]
    is_minimum = (inner < window_min[: len(inner)]) & (
        inner <= window_min[radius + 1 :]
    )
    return np.flatnonzero(is_minimum) + radius


def filter_cuts_within_rows(
    cuts: np.ndarray, bounds: np.ndarray, min_before: int, min_after: int
) -> np.ndarray:
    """Keep the cut points with the required number of values before and after them in their row."""
    row_idx = np.searchsorted(bounds[1:-1], cuts, side="right")
    return cuts[
        (cuts - bounds[row_idx] >= min_before)
        & (bounds[row_idx + 1] - cuts >= min_after)
    ]
