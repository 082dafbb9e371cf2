"""Packing documents into training sequences of several context sizes.

Each document fills as many maximum-length windows as possible, and its remainder is assigned to the
shortest tier that fits it. Tiers are packed from longest to shortest, filling unused space from the
shorter tiers. Sequences of the same size and similar attention cost are then grouped into training
steps to avoid stragglers. Planning uses lengths only; the token ids are shuffled once, at the end.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from renewcast.functions.text import map_values
from renewcast.llm.checkpoints import checkpoint, checkpoint_result
from renewcast.llm.tokens import ID_TYPE, Vocabulary, tokenize_into_chunks
from renewcast.operators.ordered import RunningSum, position, scan_large_groups

_PLACEMENT = pa.struct(
    dict.fromkeys(("chunk_id", "skip", "length", "offset"), pa.int64())
)
_WINDOW_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "capacity", "cost", "draw"), pa.int64())
    | {"pieces": pa.list_(_PLACEMENT)}
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at offset ``skip``."""

    length: int
    item: int
    skip: int = 0


@dataclass(frozen=True)
class ContextTiers:
    """Context ``sizes`` in ascending order, and the token budget per training step for all tiers.

    A maximum-length window may have up to ``max_gap`` padding tokens to avoid splitting an item.
    Shorter windows are always exactly full. Remainders are packed in shards of ``shard_items``,
    and only the last window of a shard can have more padding.
    """

    sizes: tuple[int, ...] = (128, 256, 512, 1024)
    step_tokens: int = 16_384
    max_gap: int = 4
    shard_items: int = 2048

    def __post_init__(self):
        if (
            not self.sizes
            or min(self.sizes) < 1
            or list(self.sizes) != sorted(set(self.sizes))
        ):
            raise ValueError("The sizes must be positive and rising")
        if any(self.step_tokens % size for size in self.sizes) or self.step_tokens < 1:
            raise ValueError(
                "A step must hold a whole number of sequences of every size"
            )
        if self.shard_items < 1 or not 0 <= self.max_gap < self.longest:
            raise ValueError(
                "A shard needs an item, and a gap must be shorter than a window"
            )

    @property
    def longest(self) -> int:
        """The size of the longest tier."""
        return self.sizes[-1]

    def pack(self, lengths: Sequence[int]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the size and pieces of each packed window. Items must fit in the longest tier."""
        tiers: list[list[Piece]] = [[] for _ in self.sizes]

        def add_to_tier(piece: Piece) -> None:
            insort(tiers[bisect_left(self.sizes, piece.length)], piece)

        def pop_best_fit(gap: int, allow_split: bool) -> Piece | None:
            """Pop the longest piece that fits, or split the shortest one to fit if allowed."""
            for tier in reversed(tiers):
                if n_fitting := bisect_left(tier, (gap + 1,)):
                    return tier.pop(n_fitting - 1)
            if not (allow_split and any(tiers)):
                return None
            length, item, skip = next(filter(None, tiers)).pop(0)
            add_to_tier(Piece(length - gap, item, skip + gap))
            return Piece(gap, item, skip)

        for item, length in enumerate(lengths):
            add_to_tier(Piece(length, item))
        for size, tier in zip(reversed(self.sizes), reversed(tiers)):
            allowed_gap = self.max_gap if size == self.longest else 0
            while tier:
                pieces, gap = [], size
                while piece := pop_best_fit(gap, allow_split=gap > allowed_gap):
                    pieces.append(piece)
                    gap -= piece.length
                yield self.longest if gap else size, pieces


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    tiers: ContextTiers = ContextTiers(),
    order: Column | None = None,
) -> DataFrame:
    """Tokenize and pack a corpus. Every token belongs to exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids`` as
    little-endian unsigned 32-bit integers, ``doc_tokens``, ``sequence_id``, ``offset`` in that
    sequence, the sequence's ``capacity`` including padding, and its ``step``.

    If ``order`` is given, such as the position in a mix, nearby documents are packed together and
    each tier's steps follow that order, shard by shard. Otherwise, steps are balanced across the
    whole corpus.

    A null or empty text yields only the end-of-document token, and a long text spans as many
    windows as needed. Every row is packed as a document, including duplicates and rows with a null
    id. Ties on length are broken by content hash. Other columns are ignored, and empty input
    returns no rows.
    """
    ordered = docs.select(
        "doc_id", "text", (F.lit(0) if order is None else order).alias("order")
    )
    chunks = tokenize_into_chunks(ordered, vocabulary, tiers.longest).withColumns(
        {
            "chunk_id": F.monotonically_increasing_id(),
            "draw": F.xxhash64("doc_id", "start", "ids"),
        }
    )
    chunks = checkpoint(chunks, "tokens")

    def build_packing_plan() -> DataFrame:
        sort_keys = ["order", "draw", "chunk_id"]
        remainder_count = RunningSum((F.col("length") < tiers.longest).cast("int"))
        indexed = scan_large_groups(
            chunks.select(*sort_keys, "length"), [], sort_keys, place=remainder_count
        )
        shard = F.expr(f"(place - 1) div {tiers.shard_items}")
        windows = _windows(indexed.withColumn("shard", shard).drop("order"), tiers)
        if order is None:
            windows = windows.withColumn("shard", F.lit(0))
        sequences = _assign_training_steps(checkpoint(windows, "windows"), tiers)
        return sequences.select(F.inline("pieces"), "sequence_id", "capacity", "step")

    pieces = checkpoint_result(docs.sparkSession, "packing-plan", build_packing_plan)
    joined = chunks.drop("length").join(pieces.hint("shuffle_hash"), "chunk_id")
    id_bytes = ID_TYPE.itemsize
    return joined.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        "length",
        F.expr(
            f"substring(ids, int(skip * {id_bytes} + 1), int(length * {id_bytes}))"
        ).alias("ids"),
        *("doc_tokens", "sequence_id", "offset", "capacity", "step"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its zero-padded ``ids`` and the piece ``lengths`` that a
    trainer uses to build the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, (F.col("capacity") * ID_TYPE.itemsize).cast("int"), F.lit(b"\0")
    )
    sequences = pieces.groupBy("sequence_id", "capacity", "step").agg(sorted_pieces)
    return sequences.withColumns(
        {"ids": padded, "lengths": F.col("pieces.length")}
    ).drop("pieces")


def _windows(chunks: DataFrame, tiers: ContextTiers) -> DataFrame:
    """Return packed windows with their pieces and attention ``cost`` (sum of squared lengths)."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        items = shard.sort_by("place").to_pydict()
        windows = []
        for capacity, pieces in tiers.pack(items["length"]):
            offsets = accumulate((piece.length for piece in pieces), initial=0)
            placements = [
                (items["chunk_id"][piece.item], piece.skip, piece.length, offset)
                for piece, offset in zip(pieces, offsets)
            ]
            cost = sum(piece.length**2 for piece in pieces)
            tiebreaker = items["draw"][pieces[0].item] ^ pieces[0].skip
            windows.append((items["shard"][0], capacity, cost, tiebreaker, placements))
        return pa.Table.from_struct_array(pa.array(windows, pa.struct(_WINDOW_SCHEMA)))

    length = F.col("length")
    zero = F.lit(0).cast("bigint")
    remainders = chunks.filter(length < tiers.longest)
    packed = remainders.groupBy("shard").applyInArrow(
        pack_shard, from_arrow_schema(_WINDOW_SCHEMA)
    )

    full_piece = F.struct(
        "chunk_id", zero.alias("skip"), "length", zero.alias("offset")
    )
    full_chunks = chunks.filter(length == tiers.longest)
    return packed.union(
        full_chunks.select(
            "shard", length, length * length, "draw", F.array(full_piece)
        )
    )


def _assign_training_steps(windows: DataFrame, tiers: ContextTiers) -> DataFrame:
    """Number windows by size, shard and cost, and batch consecutive same-size ones into steps."""
    counts_by_size = dict(windows.groupBy("capacity").count().collect())
    window_counts = [counts_by_size.get(size, 0) for size in tiers.sizes]
    step_counts = [
        -(-count * size // tiers.step_tokens)
        for count, size in zip(window_counts, tiers.sizes)
    ]

    def get_tier_offset(counts: list[int]) -> Column:
        return map_values(
            F.col("capacity"), dict(zip(tiers.sizes, accumulate(counts, initial=0)))
        )

    # Alternate ascending and descending cost so that a step spanning two shards is also balanced.
    signed_cost = F.when(F.col("shard") % 2 == 0, F.col("cost")).otherwise(
        -F.col("cost")
    )
    sort_keys = ["shard", signed_cost, "draw", F.col("pieces")[0]["chunk_id"]]
    ranked = scan_large_groups(windows, ["capacity"], sort_keys, rank=position())
    step = F.expr(f"(rank - 1) * capacity div {tiers.step_tokens}")
    return ranked.withColumns(
        {
            "sequence_id": get_tier_offset(window_counts) + F.col("rank") - 1,
            "step": get_tier_offset(step_counts) + step,
        }
    )
