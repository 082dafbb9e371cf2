"""Hashed n-gram text features, for use on executors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from renewcast.llm import arrays
from renewcast.llm.arrays import Ragged

# Maps letters, digits and non-ASCII bytes to their character class, and other bytes to themselves.
_BYTE_SHAPE_TABLE = np.minimum(np.arange(256), 0x80).astype(np.uint8)
for _first, _last in ("az", "AZ", "09"):
    _BYTE_SHAPE_TABLE[arrays.is_between(_BYTE_SHAPE_TABLE, _first, _last)] = ord(_first)


def words(texts: Ragged) -> Ragged:
    """Tokenise texts into word hashes after lowercasing ASCII letters."""
    return arrays.hash_words(arrays.lower_ascii(texts))


def word_shapes(texts: Ragged) -> Ragged:
    """Encode each word's leading and trailing byte classes and whether it repeats the previous word.

    This captures all-caps text, symbols and repeated words regardless of vocabulary or language.
    """
    starts, ends = arrays.find_word_spans(texts)
    hashes = arrays.hash_spans(texts.values, starts.values, ends)
    shapes = np.zeros(len(ends) + 1, np.uint64)
    shapes[1:-1] = hashes[1:] == hashes[:-1]
    shapes[starts.bounds] = 0
    shapes = shapes[:-1]
    for offsets in (starts.values, np.minimum(starts.values + 1, ends - 1), ends - 1):
        shapes = shapes << 8 | _BYTE_SHAPE_TABLE[texts.values[offsets]]
    return Ragged(shapes, starts.bounds)


def characters(texts: Ragged) -> Ragged:
    """Decode texts into Unicode code points. The input must be valid UTF-8."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    sizes = texts.sizes - texts.count(arrays.is_continuation(texts.values))
    return Ragged(code_points, arrays.sizes_to_offsets(sizes))


def length_class(texts: Ragged) -> Ragged:
    """Return one token per text: its log-scale length bucket, with two buckets per doubling."""
    return Ragged(
        (2 * np.log2(texts.sizes + 1)).astype(np.uint64), np.arange(len(texts) + 1)
    )


@dataclass(frozen=True)
class NGrams:
    """N-grams of the given ``widths`` over a text's ``tokens``, hashed into ``2**bits`` buckets."""

    tokens: Callable[[Ragged], Ragged]
    widths: tuple[int, ...]
    bits: int = 18

    def count(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct feature indices and their n-gram counts."""
        tokens, keys = self.tokens(texts), []
        dtype = np.uint32 if len(texts) << self.bits < 1 << 32 else np.uint64
        row_offsets = np.arange(len(texts) + 1, dtype=dtype) << self.bits
        for width in self.widths:
            ngrams = arrays.hash_ngrams(tokens, width)
            indices = (ngrams.values >> 64 - self.bits).astype(dtype)
            keys.append(np.repeat(row_offsets[:-1], ngrams.sizes) | indices)
        distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
        return (
            Ragged(
                distinct & (1 << self.bits) - 1, np.searchsorted(distinct, row_offsets)
            ),
            counts,
        )


@dataclass(frozen=True)
class Features:
    """Concatenated n-gram feature blocks, as binary ``indicators`` or square-root counts.

    Each block is L2-normalised so that long and short texts are comparable.
    """

    kinds: Sequence[NGrams]
    indicators: bool

    @property
    def width(self) -> int:
        """The total number of features."""
        return sum(1 << spec.bits for spec in self.kinds)

    def blocks(self, texts: Ragged) -> list[tuple[Ragged, Ragged]]:
        """Return the feature indices and values of all texts, one pair per block."""
        blocks, offset = [], 0
        for spec in self.kinds:
            indices, counts = spec.count(texts)
            squares = np.ones_like(counts) if self.indicators else counts
            squared_norms = np.diff(arrays.sizes_to_offsets(squares)[indices.bounds])
            values = np.sqrt(
                squares / np.repeat(squared_norms, indices.sizes), dtype=np.float32
            )
            bounds = indices.bounds
            blocks.append(
                (Ragged(indices.values + offset, bounds), Ragged(values, bounds))
            )
            offset += 1 << spec.bits
        return blocks

    def rows(self, texts: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's sparse feature vector as ``(indices, values)``."""
        parts = list(zip(*self.blocks(texts)))
        return [
            tuple(np.concatenate([block[row] for block in part]) for part in parts)
            for row in range(len(texts))
        ]

    def dot(self, texts: Ragged, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each text's feature vector with ``weights``."""
        return sum(
            np.bincount(
                indices.owners, weights.take(indices.values) * values.values, len(texts)
            )
            for indices, values in self.blocks(texts)
        )
