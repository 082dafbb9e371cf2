"""Synthetic text data and helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from renewcast.llm.corpus import read_corpus_table
from renewcast.sources.storage import create_local_dataframe

SYLLABLES = "ka lo mi ne su ta vi ro pe dun gar fen ül çé ño bri sto wex jy qua".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate ``num_words`` random words. Different seeds give texts with no shared passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def read_document_rows(spark: SparkSession, input_dir: str) -> list[tuple]:
    """Collect the documents table in ``input_dir`` as ``(doc_id, text)`` tuples."""
    docs_df = read_corpus_table(spark, input_dir, "documents")
    return [tuple(row) for row in docs_df.select("doc_id", "text").collect()]


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École  KK İ ΣΑΣ 😀 \x00 nul",
    "漢字かな交じり文" * 40,
    "a" * 3000,
    "line\r\n\n\nline\r\n\n",
    generate_text(99, 30_000, 12),
)

# Edge-case texts with unique IDs, followed by null IDs, a duplicate ID and an exact duplicate row.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, 9000),
    (None, generate_text(101, 40)),
    (None, None),
    (-5, generate_text(102, 40)),
    (-5, generate_text(103, 40)),
    (9100, generate_text(104, 60, 6)),
    (9100, generate_text(104, 60, 6)),
)
