"""Distributed connected components for graphs too large for a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.checkpoints import checkpoint
from renewcast.llm.salting import salted_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, omitting the roots.
    ``edges`` should be a materialised DataFrame with two integer columns.

    Each task contracts its bucket of edges into stars. Between iterations, pointer jumping halves
    long chains and the edges are regrouped by source node. High-degree nodes do not cause skew,
    because a task emits at most one outgoing edge per node.
    """
    num_buckets = max(1, math.ceil(edges.count() / edges_per_task))
    edges = edges.toDF("node", "root")
    bucket_cols = ["node", "root"]
    while True:
        bucketed_df = edges.withColumn(
            "share", F.pmod(F.xxhash64(*bucket_cols), F.lit(num_buckets))
        )
        stars_df = bucketed_df.groupBy("share").applyInArrow(
            _contract_edges, "node bigint, root bigint"
        )
        stars_df = checkpoint(stars_df, "stars")

        endpoints_df = stars_df.select("node", F.col("root").alias("target")).union(
            stars_df.select("root", F.lit(None))
        )
        nodes_df = endpoints_df.groupBy(F.col("node").alias("root")).agg(
            F.min("target").alias("target"), F.count("*").alias("count")
        )
        nodes_df = checkpoint(nodes_df, "nodes")
        if nodes_df.filter("target IS NOT NULL AND count > 1").isEmpty():
            return stars_df
        joined_df = salted_join(stars_df, nodes_df, "root", "node")
        edges = joined_df.select("node", F.coalesce("target", "root").alias("root"))
        bucket_cols = ["node"]


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract edges into stars, linking each node to the smallest node in its local component."""
    pairs = [edges["node"].to_numpy(), edges["root"].to_numpy()]
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])
