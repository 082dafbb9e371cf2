"""Weighted interleaving of sources, so that every prefix of the mix matches the target weights.

Each source's documents are shuffled and split into blocks. As in proportionate-fair (Pfair)
scheduling, block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is
due before slot ``ceil((j + 1) / w)``, and each slot goes to the released block with the earliest
deadline. After any ``t`` slots, a source's block count differs from ``w * t`` by less than one.

With integer shares the schedule is periodic, so one cycle is computed from the shares alone and
each document's position is derived from its rank within its source.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.corpus import unpack_row, pack_row
from renewcast.operators.ordered import GroupTotal, WindowOp, position, scan_slices
from renewcast.session import get_shuffle_partitions
from renewcast.sources.storage import create_local_dataframe

BLOCK_SIZE = 4
MAX_CYCLE = 100_000


@dataclass(frozen=True)
class Mixture:
    """Target weights as integer shares, such as ``{"web": 7, "books": 3}``.

    Unlisted and null sources are pooled and together get the share ``others``. If ``quota`` is
    set, up to that many documents from each pooled source are spread evenly across the pool, and
    the rest are unused. The one-block error bound applies to the pool as a whole.
    """

    shares: Mapping[str, int]
    others: int = 0
    quota: int | None = None

    def __post_init__(self):
        shares = [self.others, *self.shares.values()]
        if min(shares) < 0 or not 0 < sum(shares) <= MAX_CYCLE:
            raise ValueError(
                f"Shares must not be negative, and must add up to 1 to {MAX_CYCLE}"
            )
        if self.quota is not None and self.quota < 1:
            raise ValueError("The quota must be at least 1")

    @property
    def streams(self) -> list[int]:
        """The shares in lowest terms: the pool first, followed by the named sources."""
        shares = [self.others, *self.shares.values()]
        divisor = math.gcd(*shares)
        return [share // divisor for share in shares]


def compute_balanced_mixture(
    docs: DataFrame, coverage: float = 0.8, block_size: int = BLOCK_SIZE
) -> Mixture:
    """Compute the most uniform weights that use ``coverage`` of the corpus without oversampling.

    Small sources are used in full, and large ones split the remainder equally. Sources smaller than
    one block or 1/10,000 of the corpus are pooled, so at most 10,000 sources are named. Each pooled
    source is still capped individually, and the pool gets the sum of their shares. Rows with a null
    source count as one pooled source.
    """
    total = docs.count()
    sizes = docs.groupBy("source").agg(F.count("*").alias("size"))
    name = F.when(F.col("size") >= max(block_size, total / 10_000), F.col("source"))
    # Grouping pooled sources by size bounds the collect: n rows have under sqrt(2n) distinct sizes.
    groups = sizes.groupBy(name.alias("name"), "size").count().collect()
    named_sizes = dict(
        sorted((source, size) for source, size, _ in groups if source is not None)
    )
    pool_histogram = {
        size: n_sources for source, size, n_sources in groups if source is None
    }

    def count_stream_blocks(cap: int) -> list[int]:
        quota = cap * block_size
        pool_size = sum(
            min(size, quota) * n_sources for size, n_sources in pool_histogram.items()
        )
        return [
            pool_size // block_size,
            *(min(size, quota) // block_size for size in named_sizes.values()),
        ]

    def count_total_blocks(cap: int) -> int:
        return sum(count_stream_blocks(cap))

    cap = bisect_left(
        range(total), coverage * count_total_blocks(total), key=count_total_blocks
    )
    if not cap:
        return Mixture({}, others=1)
    divisor = max(count_total_blocks(cap), MAX_CYCLE)
    pool_share, *shares = (
        n_blocks * MAX_CYCLE // divisor for n_blocks in count_stream_blocks(cap)
    )
    # If all pooled sources exceed the cap, the pool lasts until the smallest one is exhausted.
    quota = (
        max(cap * block_size, min(pool_histogram))
        if sum(pool_histogram.values()) > 1
        else None
    )
    return Mixture(dict(zip(named_sizes, shares)), pool_share, quota)


def build_pfair_schedule(shares: Sequence[int]) -> list[list[int]]:
    """Return each share's slots in one cycle, breaking deadline ties by input order."""
    cycle_length = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    waiting = [(0, stream) for stream, share in enumerate(shares) if share]
    ready = []
    for slot in range(cycle_length):
        while waiting and waiting[0][0] <= slot:
            _, stream = heapq.heappop(waiting)
            deadline = -(-(len(slots[stream]) + 1) * cycle_length // shares[stream])
            heapq.heappush(ready, (deadline, stream))
        _, stream = heapq.heappop(ready)
        slots[stream].append(slot)
        heapq.heappush(
            waiting, (len(slots[stream]) * cycle_length // shares[stream], stream)
        )
    return slots


def mix_sources(
    docs: DataFrame, mixture: Mixture, block_size: int = BLOCK_SIZE, seed: int = 0
) -> DataFrame:
    """Assign each document a ``position``, interleaving sources in blocks of ``block_size``.

    The mix ends as soon as any ``source`` is exhausted, since its weight can no longer be met.
    Positions are contiguous from 0, and null for unused documents. Every row is returned with its
    source's target ``weight``, its ``block``, that block's ``release`` and ``deadline``, and the
    block's scheduled ``slot``, even if that falls after the end of the mix.

    A source with a share of 0 gets nulls, and one with no documents is dropped from the mixture.
    Null sources are pooled. Texts are passed through but not inspected. Rows within a source are
    ordered by id hash; ties (null or duplicate ids) are ranked consecutively in arbitrary order.
    Other columns pass through unless an output column has the same name, and empty input returns
    no rows.
    """
    if block_size < 1:
        raise ValueError("The block size must be at least 1")
    spark = docs.sparkSession
    # Collected and broadcast data is bounded: one row per share or per slot of a single cycle.
    stream_lookup = create_local_dataframe(
        spark, enumerate(mixture.shares, 1), "stream int, source string"
    )
    rows = pack_row(
        docs, F.col("source"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    rows = rows.join(F.broadcast(stream_lookup), "source", "left").fillna(0, "stream")

    sizes = dict(rows.groupBy("stream").count().collect())
    if mixture.quota and 0 in sizes:
        pool = rows.filter("stream = 0")
        capped_count = F.sum(F.least("count", F.lit(mixture.quota)))
        sizes[0] = pool.groupBy("source").count().agg(capped_count).first()[0]
        rows = rows.filter("stream > 0").unionByName(
            _interleave_sources(pool, mixture.quota, seed)
        )
    shares = [share * (stream in sizes) for stream, share in enumerate(mixture.streams)]
    schedule = build_pfair_schedule(shares)
    cycle_length = sum(shares)
    slot_lookup = create_local_dataframe(
        spark,
        (
            (stream, turn, slot)
            for stream, slots in enumerate(schedule)
            for turn, slot in enumerate(slots)
        ),
        "stream int, turn bigint, cycle_slot bigint",
    )
    active_shares = {stream: share for stream, share in enumerate(shares) if share}
    share_lookup = create_local_dataframe(
        spark, active_shares.items(), "stream int, share int"
    )

    def first_unfilled_position(stream: int) -> int:
        block, offset = divmod(sizes[stream], block_size)
        n_cycles, turn = divmod(block, shares[stream])
        return (n_cycles * cycle_length + schedule[stream][turn]) * block_size + offset

    ranked = _rank_within_groups(rows, "stream")
    scheduled = (
        ranked.withColumn("block", F.expr(f"(rank - 1) div {block_size}"))
        .join(F.broadcast(share_lookup), "stream", "left")
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(F.broadcast(slot_lookup), ["stream", "turn"], "left")
    )
    slot = F.expr(f"block div share * {cycle_length} + cycle_slot")
    mix_position = slot * block_size + (F.col("rank") - 1) % block_size
    return unpack_row(
        scheduled,
        weight=F.try_divide("share", F.lit(cycle_length)),
        block=F.col("block"),
        release=F.expr(f"block * {cycle_length} div share"),
        deadline=F.expr(f"((block + 1) * {cycle_length} + share - 1) div share"),
        slot=slot,
        position=F.when(
            mix_position < min(map(first_unfilled_position, active_shares), default=0),
            mix_position,
        ),
    )


def _rank_within_groups(
    df: DataFrame, group_col: str, **window_ops: WindowOp
) -> DataFrame:
    """Add a 1-based ``rank`` by ``draw`` within each group, and apply any extra ``window_ops``."""
    # Slice on the high bits of the hash so that even the largest source is spread across all tasks.
    slice_id = F.shiftright(
        "draw", 62 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    return scan_slices(
        df, [group_col], ["draw"], slice_id, rank=position(), **window_ops
    )


def _interleave_sources(pool: DataFrame, quota: int, seed: int) -> DataFrame:
    """Space each source's ``draw`` values evenly: negative within its quota, else non-negative."""
    rank, size = F.col("rank"), F.col("size")
    # Offset each source, since sources of equal size would otherwise get identical sort keys.
    phase = (
        F.xxhash64(F.lit(seed), F.col("source").isNull(), "source") / 2.0**64
    ) + 0.5
    shifted_rank = rank - 1 + phase
    sort_key = F.when(
        rank <= quota, shifted_rank / F.least(size, F.lit(quota)) - 1
    ).otherwise((shifted_rank - quota) / (size - quota))
    ranked = _rank_within_groups(pool, "source", size=GroupTotal(F.lit(1)))
    return ranked.withColumn("draw", F.floor(sort_key * 2.0**63)).drop("rank", "size")
