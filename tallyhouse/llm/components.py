"""Distributed connected components, using graph contraction within and across partitions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.workers import Columns, map_batches
from tallyhouse.network.edges import join_node_attributes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir


def connected_components(
    edges: DataFrame, scratch: ScratchDir, links_per_task: int = 2**20
) -> DataFrame:
    """Map each `node` to its component's `leader`, given (`source`, `target`) edges of 64-bit ids.

    In each pass, every task contracts its partition of the edges to stars around randomly ranked
    roots, and each node is merged into its lowest-ranked root. This removes a constant fraction of
    the nodes on average, so the number of passes is logarithmic for any graph topology.
    """
    edges, edge_count = scratch.store_measured(edges.distinct(), count("*"))
    leaders_by_pass = []
    while edge_count:
        partitioned_edges = edges.repartition(ceil(edge_count / links_per_task))
        to_stars = partial(_contract_to_stars, seed=len(leaders_by_pass))
        stars = scratch.store(
            map_batches(
                partitioned_edges, to_stars, "source long, target long, rank long"
            )
        )
        nodes = stars.groupBy(col("source").alias("node"))
        leaders_by_pass.append(
            scratch.store(nodes.agg(min_by("target", "rank").alias("leader")))
        )
        endpoint_columns = "source_leader, target_leader"
        contracted = (
            join_node_attributes(stars, leaders_by_pass[-1])
            .filter("source_leader <> target_leader")
            .selectExpr(
                f"least({endpoint_columns}) AS source",
                f"greatest({endpoint_columns}) AS target",
            )
        )
        edges, edge_count = scratch.store_measured(contracted.distinct(), count("*"))

    leaders = leaders_by_pass.pop() if leaders_by_pass else edges.toDF("node", "leader")
    for pass_leaders in reversed(leaders_by_pass):
        joined_df = lookup_join(
            pass_leaders, leaders.toDF("leader", "last"), ["leader"]
        )
        leaders = scratch.store(
            joined_df.selectExpr("node", "nvl(last, leader) AS leader")
        )
    return leaders


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a fully path-compressed union-find forest rooted at the lowest ids."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[Columns]:
    """Map each node in a partition of edges to the root of its partition-local component."""
    edges = [np.stack([batch["source"], batch["target"]], axis=1) for batch in batches]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    ranks = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    ranks, first_index, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    roots = np.arange(len(ranks))
    union_edges(roots, node_indices[0::2], node_indices[1::2])
    yield {
        "source": endpoints[first_index],
        "target": endpoints[first_index[roots]],
        "rank": ranks[roots],
    }
