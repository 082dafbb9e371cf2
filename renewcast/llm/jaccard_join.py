"""Near-duplicate clustering with an exact Jaccard similarity join on parity sketches.

1. Filter out documents with too many unique sketch segments, and deduplicate identical shingle
   sets into a single node.
2. Join nodes on their rarest segments within each size band. By the pigeonhole principle, every
   similar pair shares at least one neighbourhood (a group of candidate matches).
3. Compare each neighbourhood in blocks of bounded size: filter by the Hamming distance of the
   sketches, then verify on the sets. Its most representative member (the centre) is replicated to
   every block, which connects a large group of near duplicates without an all-pairs comparison.
4. If a multi-block neighbourhood still spans several clusters, join its members again on single
   sketch bits and compare all cross-cluster pairs.

No step samples or caps candidates, so the clusters are exact except for 64-bit hash collisions.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.llm import arrays
from renewcast.llm.arrays import Batches, Ragged
from renewcast.llm.checkpoints import checkpoint, checkpoint_result
from renewcast.llm.components import connected_components
from renewcast.llm.corpus import document_key, unpack_row, pack_row
from renewcast.llm.parity import BANDS_ABOVE, Signatures, JaccardSimilarity
from renewcast.llm.prefilter import bloom_prefilter
from renewcast.llm.salting import Salts, salted_join
from renewcast.llm.screening import prefilter_shingle_sets

BLOCK_SHINGLES = 1 << 18

# Fixed cost per set, in shingles, which limits the number of small sets in a block.
_SET_OVERHEAD = 1024

_SignatureFn = Callable[[Ragged], Iterable[Signatures]]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and
    ``component_size`` for every input row. The similarity threshold is inclusive. A text shorter
    than a shingle yields one shingle, a null or blank text yields none and forms a singleton, and
    long texts are not truncated. Duplicate rows are treated as copies of each other. Rows that only
    share an id are separate documents, and a cluster with only null ids has a null id. Other
    columns are ignored, and empty input returns no rows.

    ``block_shingles`` limits how much a task compares at once and does not affect the result.
    """
    return _compute_clusters(docs, similarity, block_shingles).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("members").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with ties broken by the smallest text hash. Identical rows
    are deduplicated even if their text is blank.
    """
    canonical_keys = (
        _compute_clusters(docs, similarity, block_shingles)
        .filter("key = first")
        .select("key")
    )
    rows = pack_row(docs, document_key()).dropDuplicates(["key"])
    return unpack_row(rows.join(canonical_keys.distinct(), "key", "left_semi"))


def _compute_clusters(
    docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    """Return each row's ``key`` and ``size``, with its cluster's smallest key (``first``) and row
    count (``members``)."""

    def build_clusters() -> DataFrame:
        sets = prefilter_shingle_sets(docs, similarity).withColumns(
            {
                "digest": F.unhex(F.md5("shingles")),
                "node": F.monotonically_increasing_id(),
            }
        )
        sets = checkpoint(sets, "shingle-sets")
        candidates = sets.filter("digest IS NOT NULL")
        nodes = candidates.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("node", "key", "size")),
            F.first("shingles").alias("shingles"),
            F.count("*").alias("count"),
        )
        nodes = checkpoint(nodes, "distinct-sets")

        node_roots = _with_roots(
            nodes, _SimilaritySelfJoin(nodes, similarity, block_shingles).components()
        )
        clusters = node_roots.groupBy("root").agg(
            F.min("key").alias("first"),
            F.sum("count").alias("members"),
            F.count("*").alias("count"),
        )
        digest_counts = node_roots.select(
            "digest", "root", F.col("count").alias("copies")
        )
        digest_clusters = salted_join(
            digest_counts, checkpoint(clusters, "classes"), "root", "digest"
        )
        digest_clusters = digest_clusters.select(
            "digest", "first", "members", F.col("copies").alias("count")
        )

        rows = candidates.select("key", "size", "digest")
        clustered = salted_join(
            rows, checkpoint(digest_clusters, "classed-sets"), "digest", "key"
        )
        singletons = sets.filter("digest IS NULL").select(
            "key", "size", "key", F.lit(1)
        )
        return clustered.select("key", "size", "first", "members").union(singletons)

    return checkpoint_result(docs.sparkSession, "near-duplicates", build_clusters)


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


class _SimilaritySelfJoin:
    """Similarity self-join over checkpointed distinct sets (``node``, ``size``, ``shingles``)."""

    def __init__(
        self, nodes: DataFrame, similarity: JaccardSimilarity, block_shingles: int
    ):
        self.sets = nodes.select("node", "shingles")
        self.similarity = similarity
        self.block_shingles = block_shingles

    def components(self) -> DataFrame:
        """Return the component ``root`` of each non-root ``node``."""
        similarity = self.similarity
        members = _checkpoint_neighbourhoods(
            self.sets,
            lambda sets: (
                similarity.signatures(sets, offset) for offset in BANDS_ABOVE
            ),
        )
        hub_stats = members.groupBy("hub").agg(
            F.count("*").alias("count"),
            self._blocks(F.lit(True)).alias("blocks"),
            F.min_by("node", F.struct(F.col("private") / F.col("size"), "node")).alias(
                "centre"
            ),
        )
        hub_stats = checkpoint(hub_stats.filter("count > 1"), "neighbourhoods")
        members = checkpoint(
            salted_join(members, hub_stats, "hub", "node"), "neighbours"
        )

        is_centre = F.col("node") == F.col("centre")
        n_blocks = F.col("blocks")
        tiles = F.when(is_centre, _index_sequence(n_blocks)).otherwise(
            F.array(_assign_block(n_blocks))
        )
        edges = self._links(members.withColumn("root", F.col("node")), self.sets, tiles)
        components = connected_components(edges)

        multi_block_members = _with_roots(
            members.filter(n_blocks > 1).select("hub", "node"), components
        )
        split_hubs = multi_block_members.groupBy("hub").agg(
            F.count("*").alias("count"),
            (F.min("root") < F.max("root")).alias("is_divided"),
        )
        split_hubs = checkpoint(
            split_hubs.filter("is_divided"), "divided-neighbourhoods"
        )
        if split_hubs.isEmpty():
            return components
        unresolved = salted_join(
            members.select("hub", "node"), split_hubs, "hub", "node"
        )
        sets = bloom_prefilter(self.sets, unresolved, "node").join(
            unresolved, "node", "left_semi"
        )
        new_edges = self._remaining_links(
            checkpoint(sets, "unsettled-sets"), components
        )
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )

    def _remaining_links(self, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Return edges connecting all similar ``sets`` that are still in different clusters."""
        numerator, denominator = self.similarity.ratio

        def single_bit_signatures(batch: Ragged) -> Iterable[Signatures]:
            max_missing = batch.sizes * (denominator - numerator) // denominator
            return [Signatures(batch, np.arange(len(batch)), max_missing + 1)]

        members = _checkpoint_neighbourhoods(sets, single_bit_signatures)
        hub_stats = members.groupBy("hub").agg(
            F.count("*").alias("count"), F.min("size").alias("least")
        )
        members = salted_join(
            members, checkpoint(hub_stats, "smallest-sets"), "hub", "node"
        )
        # Prune documents that only quote the same passage: their overlap cannot meet the threshold
        # even with the smallest set in the neighbourhood.
        members = members.filter(
            f"reach * {denominator + numerator} >= (size + least) * {numerator}"
        )
        members = checkpoint(
            _with_roots(members.select("hub", "node", "size"), components), "rest"
        )

        cluster_sizes = members.groupBy("hub", "root").agg(F.count("*").alias("sets"))
        largest_clusters = cluster_sizes.groupBy("hub").agg(
            F.sum("sets").alias("count"),
            F.max_by("root", F.struct("sets", "root")).alias("main"),
        )
        members = salted_join(
            members, checkpoint(largest_clusters, "main-classes"), "hub", "node"
        )
        in_largest = F.col("root") == F.col("main")
        hub_stats = members.groupBy("hub").agg(
            F.count("*").alias("count"),
            self._blocks(~in_largest).alias("outer"),
            self._blocks(in_largest).alias("inner"),
        )
        hub_stats = checkpoint(
            hub_stats.filter(F.col("outer") > 0), "open-neighbourhoods"
        )

        # Pair each block outside the largest cluster with every block. Blocks inside it are
        # already connected, so they are not paired with each other.
        n_outer, n_inner = F.col("outer"), F.col("inner")
        block = F.when(in_largest, n_outer + _assign_block(n_inner)).otherwise(
            _assign_block(n_outer)
        )
        tiles = F.transform(
            _index_sequence(F.when(in_largest, n_outer).otherwise(n_outer + n_inner)),
            lambda other: F.greatest(block, other) * n_outer + F.least(block, other),
        )
        return self._links(
            salted_join(members.drop("count"), hub_stats, "hub", "node"), sets, tiles
        )

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for neighbourhood members matching ``condition``."""
        total_cost = F.sum(F.when(condition, F.col("size") + _SET_OVERHEAD))
        return F.least(F.ceil(total_cost / self.block_shingles), F.count_if(condition))

    def _links(self, members: DataFrame, sets: DataFrame, tiles: Column) -> DataFrame:
        """Replicate each member's set to its ``tiles`` and find cross-cluster edges per tile."""
        similarity = self.similarity

        def find_edges(batches: Batches) -> Batches:
            for batch in batches:
                edges = []
                flat_members = batch["members"].flatten()
                sets = Ragged.of(flat_members.field("shingles"), np.uint64)
                offsets = arrays.sizes_to_offsets(
                    batch["members"].value_lengths().to_numpy()
                )
                all_roots = flat_members.field("root").to_numpy()
                for start, end in zip(offsets[:-1], offsets[1:]):
                    tile, roots = sets.rows(start, end), all_roots[start:end]
                    edges += [
                        roots[list(pair)] for pair in similarity.links(tile, roots)
                    ]
                endpoints = np.array(edges, np.int64).reshape(-1, 2)
                yield pa.record_batch(
                    {"one": endpoints[:, 0], "other": endpoints[:, 1]}
                )

        # A centre is replicated to every block, so salt the join to spread that work across tasks.
        # The planner cannot estimate the number of tiles and must not broadcast them.
        assignments = members.select(
            "hub", "node", "root", F.explode(tiles).alias("tile")
        )
        salts = Salts.plan(assignments.groupBy("node").count(), "node", "count")
        replicated = salts.join(
            assignments,
            bloom_prefilter(sets, members, "node"),
            "tile",
            strategy="merge",
        )
        grouped = replicated.repartition("hub", "tile").groupBy("hub", "tile")
        grouped = grouped.agg(
            F.collect_list(F.struct("root", "shingles")).alias("members")
        )
        return checkpoint(
            grouped.mapInArrow(find_edges, "one bigint, other bigint"), "links"
        )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "node"), n_blocks)


def _checkpoint_neighbourhoods(
    sets: DataFrame, signature_fn: _SignatureFn
) -> DataFrame:
    return checkpoint_result(
        sets.sparkSession, "members", lambda: _build_neighbourhoods(sets, signature_fn)
    )


def _build_neighbourhoods(sets: DataFrame, signature_fn: _SignatureFn) -> DataFrame:
    """Group sets by their rarest signatures (prefix filtering), without enumerating pairs.

    Signatures with the same minimum node form one neighbourhood, keyed by that node (``hub``).
    Near duplicates share hundreds of signatures, which this collapses into a few neighbourhoods.
    Returns one row per ``hub`` and ``node``, with ``size``, ``private`` (the number of unshared
    signatures) and ``reach`` (the number of signatures at least as frequent as the one that
    matched the node to the hub).
    """

    def compute_signatures(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "shingles"):
            shingles = Ragged.of(batch["shingles"], np.uint64)
            for band, (values, set_indices, prefix_lengths) in enumerate(
                signature_fn(shingles)
            ):
                metadata = {
                    "node": batch["node"].to_numpy()[set_indices],
                    "size": shingles.sizes[set_indices],
                    "band": np.full(len(set_indices), band),
                    "offered": values.sizes,
                    "needed": prefix_lengths,
                }
                signature_lists = pa.ListArray.from_arrays(
                    values.bounds, values.values.view(np.int64)
                )
                yield pa.record_batch({**metadata, "signatures": signature_lists})

    metadata_schema = ", ".join(
        f"{name} bigint" for name in ("node", "size", "band", "offered", "needed")
    )
    signatures = sets.mapInArrow(
        compute_signatures, f"{metadata_schema}, signatures array<bigint>"
    )
    signatures = checkpoint(signatures, "signatures")
    exploded = signatures.select(
        "node", "band", F.explode("signatures").alias("signature")
    )
    shared = exploded.groupBy("signature").agg(
        F.count("*").alias("count"), F.min("node").alias("hub")
    )
    shared = checkpoint(shared.filter("count > 1"), "shared-signatures")

    hits = salted_join(exploded, shared, "signature", "node").groupBy(
        "node", "band", "count", "hub"
    )
    hits = hits.agg(F.count("*").alias("hits")).join(
        signatures.drop("signatures"), ["node", "band"]
    )
    set_window = Window.partitionBy("node", "band")
    frequency_window = set_window.orderBy(F.desc("count"), F.desc("hub"))
    ranked = hits.withColumns(
        {
            "reach": F.sum("hits").over(
                frequency_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "private": F.col("offered") - F.sum("hits").over(set_window),
        }
    )
    members = ranked.filter("offered - reach < needed").groupBy("hub", "node", "size")
    return members.agg(F.min("private").alias("private"), F.max("reach").alias("reach"))
