"""Tokenize documents into token ids using a ``tokenizers`` file."""

import json
import os
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from renewcast.llm import arrays
from renewcast.llm.arrays import Batches, Ragged

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 8 << 20
_WORDS_PER_CALL = 1024

# A short run of Latin, Greek or Cyrillic letters, classified alike by all Unicode versions in use.
_PLAIN_WORD = r"\A ?[^\P{L}\x{500}-\x{10FFFF}]{1,64}\z"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _MULTIBYTE_SPACE_LEAD_BYTES
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file (in ``TOKENIZER_DIR`` by default) and its end-of-document token id.

    The file is only required on the machine that submits the job.
    """

    file: str = "byte_bpe_50k.json"
    folder: str | None = None
    end_id: int = 0

    def definition(self) -> str:
        """Return the tokenizer as JSON, with truncation and padding disabled."""
        folder = self.folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("Name the tokenizer's folder, or set TOKENIZER_DIR")
        tokenizer = Tokenizer.from_file(os.path.join(folder, self.file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer.to_str()


def extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map each token's bytes to its id.

    Returns ``None`` unless the tokenizer is a plain byte-level BPE with ids in merge order.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if config["normalizer"] or not byte_level.items() <= pre_tokenizer.items():
        return None
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return None
    # Printable bytes map to their own code points; the rest map to code points from 256 up.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = enumerate(sorted(set(range(256)) - set(printable)), 256)
    char_to_byte = {
        chr(code): byte for code, byte in (*zip(printable, printable), *non_printable)
    }
    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or merged != sorted(
        set(merged), key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged)
    }


class WordEncoder:
    """Encodes each distinct word in a batch once, producing the same ids as full-text tokenization.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts can safely be
    split there first. Plain words need no further splitting, and tiktoken applies the same merges
    to them several times faster. Falls back to encoding the full text if it contains a special
    token or if :func:`extract_merge_ranks` returned no ranks.
    """

    def __init__(self, tokenizer_json: str, merge_ranks: dict[bytes, int] | None):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._merges = merge_ranks and Encoding(
            "words", pat_str="[^\n]+|\n", mergeable_ranks=merge_ranks, special_tokens={}
        )

    def encode(self, column: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        texts = Ragged.of(column)
        split_offsets = self._cuts(texts, column)
        words = Ragged(texts.values, split_offsets).to_binary().dictionary_encode()
        encoded_dictionary = self._encode_words(words.dictionary.cast(pa.string()))
        ids = Ragged.of(encoded_dictionary.take(words.indices), ID_TYPE)
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(split_offsets, texts.bounds)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._merges:
            return self._encode_each(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        lines = "\n".join([*words.filter(is_plain).to_numpy(zero_copy_only=False), ""])
        ids = self._merges.encode_to_numpy(lines)
        is_separator = ids == self._merges.encode_single_token("\n")
        plain_ids = Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).filter(
            ~is_separator
        )
        encoded = pa.concat_arrays(
            [self._encode_each(words.filter(~is_plain)), plain_ids.to_binary()]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        batches = batched(texts.to_pylist(), _WORDS_PER_CALL)
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        packed = [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in encoded
            for encoding in batch
        ]
        return pa.array(packed, pa.binary())

    def _cuts(self, texts: Ragged, column: pa.Array) -> np.ndarray:
        data = texts.values
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.bounds] = True
        if self._merges:
            is_letter = arrays.is_between(data | 0x20, "a", "z")
            is_last_space = (
                arrays.is_space(data[:-1])
                & _IS_VISIBLE_LEAD_BYTE.take(data[1:])
                & ~is_boundary[1:-1]
            )
            # A space is a prefix of the next word; other whitespace is split off separately.
            is_boundary[:-2] |= is_last_space
            is_boundary[1:-1] |= is_last_space & (data[:-1] != ord(" "))
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            for token in self._special:
                for row in pc.indices_nonzero(
                    pc.match_substring(column, token)
                ).to_pylist():
                    is_boundary[texts.bounds[row] + 1 : texts.bounds[row + 1]] = False
        return np.flatnonzero(is_boundary)


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append the end id, and emit one row per chunk of ``max_tokens``.

    A document's last chunk may be shorter. Replaces ``text`` with ``start``, ``length``,
    ``doc_tokens`` and ``ids``. The ids are packed as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = vocabulary.definition()
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, extract_merge_ranks(tokenizer_json))
    )
    passthrough_schema = docs.drop("text").schema

    def tokenize_batches(batches: Batches) -> Batches:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or WordEncoder(*tokenizer_bc.value)
            ids = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids.values, ids.bounds[1:], vocabulary.end_id)
            sizes = ids.sizes + 1
            row_idx, chunk_idx = arrays.enumerate_rows(-(-sizes // max_tokens))
            lengths = np.minimum(sizes[row_idx] - chunk_idx * max_tokens, max_tokens)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_idx)
                        for name in passthrough_schema.names
                    },
                    "start": chunk_idx * max_tokens,
                    "length": lengths,
                    "doc_tokens": sizes[row_idx],
                    "ids": Ragged(
                        ids_with_eos, arrays.sizes_to_offsets(lengths)
                    ).to_binary(),
                }
            )

    schema = f"{passthrough_schema.toDDL()}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        tokenize_batches, schema
    )
