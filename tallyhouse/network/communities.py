"""Detect communities of accounts that transact mostly with each other.

Uses the Louvain method (Blondel et al., 2008) with parallel moves. It maximises modularity, which
discounts the edges expected from an account's degree alone. A house account that transacts with
every other account therefore does not merge the whole bank into one community, as it would under
plain label propagation.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.network.blocks import (
    Arrays,
    BlockGraph,
    IncomingEdges,
    KeyedSum,
    run_starts,
    make_sender,
    sum_by_key,
    xxhash64,
)
from tallyhouse.network.edges import add_reverse_edges, links
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir, materialize

# Moving all nodes at once would make neighbours oscillate between communities.
_MOVE_PERCENT = 70
# A single sweep may stall only because of which nodes were sampled to move.
_MAX_STALLED_SWEEPS = 2
_COMMUNITY_VOLUME = KeyedSum("volume", of="degree", by="community", at="community")


def detect_communities(postings: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return each account's `community_id` (the smallest member key), `community_size` and
    `inside_share`, the fraction of its legs whose counterparty is in the same community.

    Nodes move until modularity stops improving by more than `min_gain`. Each community is then
    contracted to one node of the next level, until a whole level gains no more than `min_gain`.
    """
    with ScratchDir(postings.sparkSession) as scratch:
        edges, leg_count = scratch.store_measured(links(postings), 2 * F.sum("weight"))
        with BlockGraph(add_reverse_edges(edges.dropna()), scratch) as graph:
            assignments = graph.state_of(
                _assign_communities(graph, leg_count or 1, min_gain, scratch)
            )
            shares, _ = graph.advance(
                assignments, make_sender("community"), _compute_inside_shares
            )
            accounts = materialize(
                graph.rows_of(
                    shares, node="long", community="long", inside_share="double"
                )
            ).withColumnRenamed("node", "account_rk")
    community_stats = accounts.groupBy("community").agg(
        F.min("account_rk").alias("community_id"), count("*").alias("community_size")
    )
    return lookup_join(accounts, community_stats, ["community"], "inner").select(
        "account_rk", "community_id", "community_size", "inside_share"
    )


def _assign_communities(
    account_graph: BlockGraph, total_weight: int, min_gain: float, scratch: ScratchDir
) -> DataFrame:
    """Map each `node` of the original graph to its `community` at the final Louvain level."""
    levels, graph = [], account_graph
    with ExitStack() as stack:
        while True:
            state, gain = _move_nodes(graph, total_weight, min_gain)
            levels.append(
                scratch.store(graph.rows_of(state, node="long", community="long"))
            )
            if gain <= min_gain:
                break
            contracted_edges = scratch.store(_contract_graph(graph, state))
            stack.close()
            graph = stack.enter_context(
                BlockGraph(add_reverse_edges(contracted_edges), scratch)
            )

    assignments = levels.pop()
    for level in reversed(levels):
        parents = level.selectExpr("node AS member", "community AS node")
        assignments = lookup_join(parents, assignments, ["node"]).selectExpr(
            "member AS node", "community"
        )
        assignments = scratch.store(assignments)
    return assignments


def _move_nodes(
    graph: BlockGraph, total_weight: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Start from singletons and move nodes to the neighbouring community with the highest gain.

    Return the best state seen and its modularity gain. Modularity follows from the sum of the
    nodes' gains for staying, so each sweep scores its input state at no extra cost.
    """
    state, _ = graph.advance(graph.nodes, make_sender(), _init_singleton_communities)
    sweep = partial(_apply_best_moves, total_weight)
    history: list[tuple[float, DataFrame]] = []
    threshold, stalled_sweeps = -inf, 0
    while stalled_sweeps < _MAX_STALLED_SWEEPS:
        next_state, stay_gain = graph.advance(
            state, make_sender("community", "volume"), sweep, _COMMUNITY_VOLUME
        )
        modularity = round(stay_gain / total_weight, 9)
        history.append((modularity, state))
        state = next_state
        stalled_sweeps = stalled_sweeps + 1
        if modularity > threshold:
            threshold = modularity + min_gain
            stalled_sweeps = 0
    best_modularity, best_state = max(history, key=lambda entry: entry[0])
    return best_state, best_modularity - history[0][0]


def _init_singleton_communities(
    state: Arrays, edges: IncomingEdges
) -> tuple[Arrays, float]:
    nodes = state["node"]
    degrees = np.add.reduceat(edges.weight, run_starts(edges.target))
    return {
        "node": nodes,
        "degree": degrees,
        "community": nodes,
        "dice": xxhash64(nodes),
    }, 0


def _apply_best_moves(
    total_weight: int, state: Arrays, edges: IncomingEdges
) -> tuple[Arrays, float]:
    """Move a block's sampled nodes to their best community, breaking ties by the larger key.

    Return the new state and the sum of all nodes' gains for staying in their current community.
    """
    node_count = len(state["node"])
    received = edges.heard
    codes, keys = pd.factorize(
        np.concatenate([state["community"], received["community"]])
    )
    volumes = np.empty(len(keys), np.int64)
    volumes[codes] = np.concatenate([state.pop("volume"), received["volume"]])
    current_codes = codes[:node_count]
    neighbour_codes = codes[node_count:][edges.source]

    may_move = state["dice"] % 100 < _MOVE_PERCENT
    is_eligible = may_move[edges.target] | (
        neighbour_codes == current_codes[edges.target]
    )
    is_eligible[edges.loops] = False
    neighbour_pairs = (edges.target * len(keys) + neighbour_codes)[is_eligible]
    candidate_pairs, weights = sum_by_key(
        np.concatenate(
            [neighbour_pairs, np.arange(node_count) * len(keys) + current_codes]
        ),
        np.concatenate([edges.weight[is_eligible], np.zeros(node_count, np.int64)]),
    )
    nodes, candidates = np.divmod(candidate_pairs, len(keys))
    is_current = candidates == current_codes[nodes]
    degrees = state["degree"][nodes]
    gains = weights - degrees / total_weight * (
        volumes[candidates] - is_current * degrees
    )

    is_best = gains == np.maximum.reduceat(gains, run_starts(nodes))[nodes]
    best_communities = np.maximum.reduceat(
        keys[candidates[is_best]], run_starts(nodes[is_best])
    )
    return (
        state | {"community": best_communities, "dice": xxhash64(state["dice"])},
        gains[is_current].sum(),
    )


def _contract_graph(graph: BlockGraph, state: DataFrame) -> DataFrame:
    """Return the inter- and intra-community edges, in the same format as `links`."""
    block_edges, _ = graph.advance(
        state, make_sender("community"), _aggregate_community_edges
    )
    return (
        graph.rows_of(block_edges, source="long", target="long", weight="long")
        .repartition(graph.tasks, "source", "target")
        .groupBy("source", "target")
        .agg(expr("sum(weight) div if(source = target, 2, 1) AS weight"))
    )


def _aggregate_community_edges(
    state: Arrays, edges: IncomingEdges
) -> tuple[Arrays, float]:
    """Sum a block's edge weights by community pair, keeping pairs with source <= target.

    Intra-community edges are counted twice, once from each endpoint.
    """
    sources = edges.heard["community"][edges.source]
    targets = state["community"][edges.target]
    is_canonical = sources <= targets
    sources, source_keys = pd.factorize(sources[is_canonical])
    targets, target_keys = pd.factorize(targets[is_canonical])
    pairs, weights = sum_by_key(
        targets * len(source_keys) + sources, edges.weight[is_canonical]
    )
    targets, sources = np.divmod(pairs, len(source_keys))
    return {
        "source": source_keys[sources],
        "target": target_keys[targets],
        "weight": weights,
    }, 0


def _compute_inside_shares(state: Arrays, edges: IncomingEdges) -> tuple[Arrays, float]:
    is_internal = (
        edges.heard["community"][edges.source] == state["community"][edges.target]
    )
    internal_weights = np.bincount(edges.target, edges.weight * is_internal)
    return (
        state
        | {"inside_share": internal_weights / np.bincount(edges.target, edges.weight)},
        0,
    )
