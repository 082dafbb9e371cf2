"""Detect credentials in text, using regexes for known formats and entropy for unknown ones.

Each run of a character class is a candidate, and is reported if any sliding window over it has
entropy comparable to that of a random key. Entropy over the whole run would miss a key next to
padding, and would increase with the run's length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretFormat:
    """A match of ``pattern`` is a secret if its ``group`` has at least ``min_length`` characters.

    The pattern must be valid in both Python and RE2, which is used to prefilter the texts.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if any ``window`` consecutive characters have an entropy
    of at least ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """The regex that matches candidate secrets."""
        return f"[{self.alphabet}]{{{self.window},}}"

    def looks_random(self, candidate: str) -> bool:
        """Return whether any window of the candidate reaches the entropy threshold."""
        return any(
            bits >= self.min_bits
            for bits in iter_window_entropies(candidate, self.window)
        )


# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
KNOWN_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", "[0-9a-f]{16,}"),
)

# About 95% of random windows in each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.15),
    CharacterClass("entropy_base32", "A-Z2-7", window=16, min_bits=3.25),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=20, min_bits=3.8),
)

# High-entropy false positives: UUIDs, identifiers and paths made of words and numbers,
# sequential characters, and documentation placeholders.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[/_-]*+((([A-Z]?[a-z]{2,}+)++|[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,4}+([/_-]++|$))++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme",
)


def iter_window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield each window's Shannon entropy in bits per character, in constant time per step.

    Entropy is ``log2(n) - sum(c * log2(c)) / n`` over the counts ``c``, and each step changes only
    the counts of the incoming and outgoing characters.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts, total = Counter(), 0.0
    for index, incoming in enumerate(candidate):
        if index >= window_size:
            outgoing = candidate[index - window_size]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if index >= window_size - 1:
            yield round(math.log2(window_size) - total / window_size, 9)


def find_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat] = KNOWN_FORMATS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every finding, without a shuffle.

    Offsets are in code points and end-exclusive. Findings are sorted by start, with ties broken by
    the order of the kinds. Known formats are always reported. An entropy candidate is suppressed if
    it is contained in an earlier finding or contains a match for an ``allow_list`` pattern.

    Each row is scanned independently and in full, so ids are ignored and duplicate rows get the
    same findings. Null or empty text has no findings. Other columns are preserved, except for an
    existing ``secrets`` column. Empty input gives empty output.
    """
    allow_patterns = [re.compile(pattern, re.ASCII) for pattern in allow_list]

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for secret_format in formats:
            for row, matches in _iter_matches(texts, secret_format.pattern):
                valid_matches = (
                    m
                    for m in matches
                    if len(m[secret_format.group]) >= secret_format.min_length
                )
                findings[row] += [
                    (secret_format.kind, *match.span()) for match in valid_matches
                ]
        for char_class in char_classes:
            for row, matches in _iter_matches(texts, char_class.pattern):
                findings[row] += [
                    (char_class.kind, *match.span())
                    for match in _filter_uncovered_matches(matches, findings[row])
                    if not any(pattern.search(match[0]) for pattern in allow_patterns)
                    and char_class.looks_random(match[0])
                ]
        return pa.array(
            [sorted(row_findings, key=lambda x: x[1]) for row_findings in findings],
            _FINDINGS_TYPE,
        )

    return docs.withColumn("secrets", scan_texts(F.make_valid_utf8("text")))


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield the index of each matching row with its leftmost, non-overlapping matches."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, re.finditer(pattern, texts[row].as_py(), re.ASCII)


def _filter_uncovered_matches(
    matches: Iterator[re.Match], findings: list[tuple]
) -> Iterator[re.Match]:
    """Yield the matches that are not fully contained in an existing finding."""
    pending_spans = sorted(((start, end) for _, start, end in findings), reverse=True)
    max_end = 0
    for match in matches:
        while pending_spans and pending_spans[-1][0] <= match.start():
            max_end = max(max_end, pending_spans.pop()[1])
        if match.end() > max_end:
            yield match
