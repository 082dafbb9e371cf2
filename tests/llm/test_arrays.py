"""Test vectorized array operations against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from renewcast.llm import arrays
from renewcast.llm.arrays import Ragged
from tests.llm.support import lower_ascii, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAÉé \n\t\x00😀", max_size=40), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(max_examples=200, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4), st.booleans())
def test_ngram_hashes_match_iff_ngrams_match(texts, ngram_size, keep_short):
    batch = Ragged.of(pa.array(["skipped", *texts], pa.string())[1:])
    hashes = arrays.hash_ngrams(
        arrays.hash_words(arrays.lower_ascii(batch)), ngram_size, keep_short
    )
    pairs = set()
    for row_index, text in enumerate(texts):
        words = split_words(lower_ascii(text))
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        ngrams = ngrams or ([tuple(words)] if keep_short and words else [])
        pairs |= set(zip(ngrams, hashes[row_index].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 7))
def test_local_minima_match_reference(values, radius):
    expected = [
        i
        for i in range(radius, len(values) - radius)
        if min(values[i - radius : i])
        > values[i]
        <= min(values[i + 1 : i + radius + 1])
    ]
    assert arrays.find_local_minima(np.array(values), radius).tolist() == expected


def test_row_slices_cover_each_row_once_with_bounded_size():
    column = pa.array(["x" * size for size in (10, 5000, 0, 700, 700, 700, 0, 0)])
    chunks = [
        column[row_slice].to_pylist()
        for row_slice in arrays.iter_row_slices(column, 1000)
    ]
    assert sum(chunks, []) == column.to_pylist()
    assert max(sum(map(len, chunk[:-1])) for chunk in chunks) <= 1000
    assert list(arrays.iter_row_slices(column[:0])) == []
