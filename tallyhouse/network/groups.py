"""Connected and strongly connected components of the account graph."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tallyhouse.network.blocks import (
    Arrays,
    BlockGraph,
    IncomingEdges,
    KeyedSum,
    make_sender,
    xxhash64,
)
from tallyhouse.network.edges import add_reverse_edges, join_node_attributes, links
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir, materialize
from tallyhouse.plans.legs import select_transfers

_MONTH_KEY = ["month_start"]
_POINTER_JUMPS = 3
_LABEL_LOOKUP = KeyedSum("adopted", of="lowest", by="node", at="lowest")


def find_connected_components(postings: DataFrame) -> DataFrame:
    """Return the smallest key, size and posting count of each account's connected component.

    Nodes are merged into randomly ranked neighbours until no edges remain (randomised contraction:
    Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant factor per iteration, so even
    a long chain takes only a logarithmic number of iterations.
    """
    with ScratchDir(postings.sparkSession) as scratch:
        is_non_loop = expr("source < target")
        weighted_edges, edge_count = scratch.store_measured(
            links(postings), count_if(is_non_loop)
        )
        edges = weighted_edges.filter(is_non_loop).drop("weight")
        merges = []
        while edge_count:
            merges.append(_find_merge_targets(edges, len(merges), scratch))
            endpoints = "source_leader, target_leader"
            contracted = (
                join_node_attributes(edges, merges[-1])
                .filter("source_leader <> target_leader")
                .selectExpr(
                    f"least({endpoints}) AS source", f"greatest({endpoints}) AS target"
                )
                .distinct()
            )
            edges, edge_count = scratch.store_measured(contracted, count("*"))

        accounts = scratch.store(
            add_reverse_edges(weighted_edges)
            .groupBy(col("source").alias("account_rk"))
            .agg(F.sum("weight").alias("legs"))
            .selectExpr("*", "account_rk AS node")
        )
        for leaders in merges:
            with_leaders = lookup_join(accounts, leaders, ["node"])
            accounts = with_leaders.selectExpr(
                "account_rk", "legs", "nvl(leader, node) AS node"
            )
        accounts = materialize(accounts)
    extra_aggs = [expr("sum(legs) div 2 AS group_postings")]
    return _add_group_stats(accounts, ["node"], extra_aggs).drop("legs", "node")


def _find_merge_targets(edges: DataFrame, seed: int, scratch: ScratchDir) -> DataFrame:
    """Find each node's merge target by following a few pointers to lower-ranked neighbours."""
    best_is_lower = f"xxhash64({seed}, best) < xxhash64({seed}, node)"
    parents = scratch.store(
        add_reverse_edges(edges)
        .groupBy(col("source").alias("node"))
        .agg(expr(f"min_by(target, xxhash64({seed}, target)) AS best"))
        .selectExpr("node", f"if({best_is_lower}, best, node) AS leader")
    )
    ancestors = parents.selectExpr("node AS origin", "leader AS node")
    for _ in range(_POINTER_JUMPS):
        ancestors = lookup_join(ancestors, parents, ["node"]).selectExpr(
            "origin", "leader AS node"
        )
    return scratch.store(ancestors.selectExpr("origin AS node", "node AS leader"))


def find_strongly_connected_components(postings: DataFrame) -> DataFrame:
    """Find each month's strongly connected components of two or more accounts.

    Each node is labelled with its lowest-ranked ancestor and descendant. If the labels match, the
    node is in that label's component. Members of any other component share the same label pair, so
    edges between different pairs are dropped and the remaining graph is searched again. Ranking by
    hash keeps the number of rounds logarithmic.
    """
    flows = select_transfers(postings).selectExpr(
        "trunc(oper_date, 'month') AS month_start", "payer AS source", "payee AS target"
    )
    with ScratchDir(postings.sparkSession) as scratch:
        edges, edge_count = scratch.store_measured(flows.distinct(), count("*"))
        components = [
            edges.selectExpr(*_MONTH_KEY, "source AS node", "source AS upstream").limit(
                0
            )
        ]
        while edge_count:
            labels = _propagate_min_labels(edges, scratch)
            components.append(labels.filter("upstream = downstream").drop("downstream"))
            unresolved = join_node_attributes(
                edges, labels.filter("upstream <> downstream"), _MONTH_KEY
            ).filter(
                "source_upstream = target_upstream AND source_downstream = target_downstream"
            )
            unresolved = scratch.store(unresolved.select(edges.columns))
            edges, edge_count = _trim_sources_and_sinks(unresolved, scratch)
        members = materialize(
            union_all(components).withColumnRenamed("node", "account_rk")
        )
    return (
        _add_group_stats(members, [*_MONTH_KEY, "upstream"])
        .filter("group_size > 1")
        .drop("upstream")
    )


def _trim_sources_and_sinks(
    edges: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Drop the edges of source and sink nodes, and return the remaining edges and their count."""
    internal_nodes = (
        add_reverse_edges(edges)
        .groupBy(*_MONTH_KEY, col("source").alias("node"))
        .agg(expr("min(is_reversed) <> max(is_reversed) AS passes_on"))
        .filter("passes_on")
        .drop("passes_on")
    )
    remaining_edges = join_node_attributes(
        edges, scratch.store(internal_nodes), _MONTH_KEY
    )
    return scratch.store_measured(remaining_edges, count("*"))


def _propagate_min_labels(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each node with its lowest-ranked `upstream` and `downstream` node, including itself.

    Labels propagate in both directions at once. Besides receiving its neighbours' labels, a node
    adopts the label of the node it currently points to (pointer jumping), so long cycles converge
    in a logarithmic number of iterations.
    """
    bidirectional_edges = add_reverse_edges(edges).withColumn("weight", lit(1))
    with BlockGraph(
        bidirectional_edges, scratch, [*_MONTH_KEY, "is_reversed"]
    ) as graph:
        state, change_count = graph.advance(
            graph.nodes, make_sender("node"), _init_labels
        )
        while change_count:
            state, change_count = graph.advance(
                state, _get_changed_labels, _update_labels, _LABEL_LOOKUP
            )
        return scratch.store(
            graph.rows_of(state, node="long", lowest="long")
            .repartition(graph.tasks, *_MONTH_KEY, "node")
            .groupBy(*_MONTH_KEY, "node")
            .agg(
                expr("min(lowest) FILTER (WHERE NOT is_reversed) AS upstream"),
                expr("min(lowest) FILTER (WHERE is_reversed) AS downstream"),
            )
        )


def _init_labels(state: Arrays, edges: IncomingEdges) -> tuple[Arrays, float]:
    updates = _select_min_labels(
        state["node"], edges.target, edges.heard["node"][edges.source]
    )
    return state | updates, updates["is_new"].sum()


def _get_changed_labels(state: Arrays) -> Arrays:
    """Return the labels to send, zeroing those already sent so that they compress well."""
    is_new = state["is_new"] | (state["adopted"] != state["lowest"])
    return {"is_new": is_new, "lowest": state["adopted"] * is_new}


def _update_labels(state: Arrays, edges: IncomingEdges) -> tuple[Arrays, float]:
    source_changed = edges.heard["is_new"][edges.source]
    candidates = edges.heard["lowest"][edges.source[source_changed]]
    updates = _select_min_labels(
        state.pop("adopted"), edges.target[source_changed], candidates
    )
    return state | updates, np.count_nonzero(updates["lowest"] != state["lowest"])


def _select_min_labels(
    labels: np.ndarray, targets: np.ndarray, candidates: np.ndarray
) -> Arrays:
    """Select the lowest-ranked of each node's current label and its incoming `candidates`."""
    ranks = xxhash64(labels)
    candidate_ranks = xxhash64(candidates)
    np.minimum.at(ranks, targets, candidate_ranks)
    # xxhash64 is a bijection on 64-bit integers, so a rank uniquely identifies its account.
    min_labels = labels.copy()
    is_min = candidate_ranks == ranks[targets]
    min_labels[targets[is_min]] = candidates[is_min]
    return {"lowest": min_labels, "is_new": min_labels != labels}


def _add_group_stats(
    members: DataFrame, group_cols: list[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Add `group_id` (the group's smallest key), `group_size` and `extra_aggs` to each member."""
    group_stats = members.groupBy(group_cols).agg(
        F.min("account_rk").alias("group_id"),
        count("*").alias("group_size"),
        *extra_aggs,
    )
    return lookup_join(members, group_stats, group_cols, "inner")
