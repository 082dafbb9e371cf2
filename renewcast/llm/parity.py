"""Shingle sets and their parity sketches, for use inside tasks.

In a parity sketch every shingle flips the bit that its hash names. Shared shingles cancel when two
sketches are XORed, so their Hamming distance never exceeds the symmetric difference of the sets.
A sketch is used in two forms. At its full width, one bit per hash value, it is cut into segments
that are known by their XOR. Folded to a few bits per shingle, it is compared bit by bit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from renewcast.llm import arrays
from renewcast.llm.arrays import Ragged

# A set is joined in its own size band and, if it is large enough, in the one above.
BANDS_ABOVE = (0, 1)

# So many segments more keep the few shingles of a tiny set from falling into the same one.
_SPARE_SEGMENTS = 32
_FOLDED_BITS_PER_SHINGLE = 4


class Signatures(NamedTuple):
    """A row of ``values`` for each set, its ``owner``, that takes part in a size band.

    Two similar sets share one of the first ``needed`` values of their rows in some band, whatever
    order all values are put in.
    """

    values: Ragged
    owner: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Sets of ``words``-word shingles are similar from a Jaccard index of ``threshold`` up."""

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 0.5 to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that no rounding decides a tie."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def max_difference(self, one, other):
        """The largest symmetric difference at which sets of these sizes are similar."""
        shared, whole = self.ratio
        return (one + other) * (whole - shared) // (whole + shared)

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """The sorted, distinct shingle hashes of each text, with A to Z in lower case."""
        words = arrays.hash_words(arrays.lower_ascii(texts))
        shingles = arrays.hash_ngrams(words, self.words, keep_short=True)
        for row in range(len(shingles)):
            shingles[row].sort()
        is_new = np.ones(len(shingles.values) + 1, bool)
        is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_new[shingles.bounds] = True
        return shingles.filter(is_new[:-1])

    def needed(self, sizes: np.ndarray, above: int) -> np.ndarray:
        """One more than the segments in which a set can differ from a partner in a band, or 0 if
        it can have none there. A band holds the sizes of one bit length, and a pair is joined in
        the band of its larger set."""
        shared, whole = self.ratio
        top = _band_upper_bound(sizes, above)
        partner = np.minimum(sizes * whole // shared, top)
        return np.where(partner > top // 2, self.max_difference(sizes, partner) + 1, 0)

    def signatures(self, sets: Ragged, above: int) -> Signatures:
        """Cut the sketches into segments for one band, and take the fullest of each.

        By the pigeonhole principle, sets that differ in at most ``d`` segments agree in at least
        ``k`` of their ``d + k`` fullest. That surplus lets the join pass over common segments.
        """
        needed = self.needed(sets.sizes, above)
        owner = np.flatnonzero(needed)
        hashes = sets.values[np.repeat(needed > 0, sets.sizes)]
        sizes, needed = sets.sizes[owner], needed[owner]

        top = _band_upper_bound(sizes, above)
        widest = self.max_difference(top, top)
        segments = 2 * widest + _SPARE_SEGMENTS
        firsts = arrays.sizes_to_offsets(segments)
        segment_of = (hashes >> 32).view(np.int64) * np.repeat(segments, sizes) >> 32
        weights = np.bincount(
            np.repeat(firsts[:-1], sizes) + segment_of, minlength=firsts[-1]
        )

        lightness = np.repeat(np.arange(len(sizes)) * 16 + 15, segments) - np.minimum(
            weights, 15
        )
        fullest_first = np.sort(lightness << 32 | np.arange(firsts[-1])) & 0xFFFFFFFF
        taken = needed + widest // 5
        row, place = arrays.enumerate_rows(taken)
        chosen = fullest_first[firsts[row] + place]

        running = np.insert(np.bitwise_xor.accumulate(hashes), 0, 0)
        edges = arrays.sizes_to_offsets(weights)
        parities = running[edges[chosen]] ^ running[edges[chosen + 1]]
        values = arrays.mix64(
            parities ^ arrays.mix64(top[row] << 32 | chosen - firsts[row])
        )
        return Signatures(Ragged(values, arrays.sizes_to_offsets(taken)), owner, needed)

    def links(self, sets: Ragged, classes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Enough similar pairs to connect all that can be connected among some sets.

        Sets that are already in one class are not compared. Of the other pairs, those whose
        folded sketches are close enough are verified on the sets themselves.
        """
        sizes = sets.sizes
        sketches = compute_folded_sketches(sets)
        classes = classes.copy()
        for one in range(len(sets) - 1):
            others = one + np.flatnonzero(classes[one:] != classes[one])
            limits = self.max_difference(sizes[one], sizes[others])
            close = (
                np.bitwise_count(sketches[others] ^ sketches[one]).sum(axis=1) <= limits
            )
            for other, limit in zip(others[close], limits[close]):
                if classes[other] != classes[one]:
                    if (
                        len(np.setxor1d(sets[one], sets[other], assume_unique=True))
                        <= limit
                    ):
                        classes[classes == classes[other]] = classes[one]
                        yield one, other


def _band_upper_bound(sizes: np.ndarray, above: int) -> np.ndarray:
    return (np.int64(1) << np.frexp(sizes)[1] + above) - 1


def compute_folded_sketches(sets: Ragged) -> np.ndarray:
    """The sets' parity sketches at one common width, as rows of 64-bit words."""
    words = int(sets.sizes.max()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    word_of = ((sets.values >> 32) * np.uint64(words) >> 32).view(np.int64)
    sketches = np.zeros(len(sets) * words, np.uint64)
    np.bitwise_xor.at(
        sketches, sets.owners * words + word_of, np.uint64(1) << (sets.values & 63)
    )
    return sketches.reshape(-1, words)
