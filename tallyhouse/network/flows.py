"""Analyse money flows along postings, from the debited to the credited account."""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from tallyhouse.network.blocks import Arrays, BlockGraph, IncomingEdges
from tallyhouse.network.edges import add_reverse_edges, join_node_attributes
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir, materialize
from tallyhouse.plans.legs import select_transfers
from tallyhouse.schemas import TOTAL

_MOST_NAMED_NODES = 100
_MOST_FRONTIERS_APART = 16


def page_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank `score`, with edges weighted by posting count.

    Dangling nodes (accounts that pay no other) distribute their score evenly over all accounts.
    Scores sum to 1, so the uniform share is whatever was not received along edges. The received
    total is measured while each iteration is written.
    """
    pairs = postings.selectExpr(
        "debet_account_rk AS source", "credit_account_rk AS target"
    )
    with ScratchDir(postings.sparkSession) as scratch:
        edges = scratch.store(
            pairs.groupBy("source", "target").agg(
                expr("count_if(source <> target) AS weight")
            )
        )
        nodes, node_count = scratch.store_measured(
            add_reverse_edges(edges)
            .groupBy(col("source").alias("node"))
            .agg(expr("sum(if(is_reversed, 0, weight)) AS paid")),
            count("*"),
        )
        # An edge with a null endpoint has zero weight. Make it a self-loop to keep the other node.
        non_null_edges = edges.selectExpr(
            "nvl(source, target) AS source", "nvl(target, source) AS target", "weight"
        ).dropna()
        nodes = nodes.withColumn("received", lit(0.0))
        uniform_share = 1 / max(node_count, 1)
        with BlockGraph(non_null_edges, scratch) as graph:
            state = graph.state_of(nodes.dropna())
            for _ in range(iterations if node_count else 0):
                send = partial(_compute_contributions, damping, uniform_share)
                state, received = graph.advance(state, send, _sum_contributions)
                uniform_share = (1 - damping * received) / node_count
            totals = graph.rows_of(state, node="long", received="double")
        return materialize(
            union_all([totals, nodes.filter("node IS NULL")]).select(
                col("node").alias("account_rk"),
                (damping * col("received") + uniform_share).alias("score"),
            )
        )


def _compute_contributions(
    damping: float, uniform_share: float, state: Arrays
) -> Arrays:
    """Return each node's PageRank contribution per outgoing posting."""
    return {
        "share": (damping * state["received"] + uniform_share)
        / np.maximum(state["paid"], 1)
    }


def _sum_contributions(state: Arrays, edges: IncomingEdges) -> tuple[Arrays, float]:
    contributions = edges.heard["share"][edges.source] * edges.weight
    received = np.bincount(edges.target, contributions, len(state["node"])).astype(
        float
    )
    return state | {"received": received}, received.sum()


def find_top_payer(postings: DataFrame) -> int | None:
    """Return the account with the most outgoing transfers, breaking ties by the smallest key."""
    top = (
        select_transfers(postings)
        .groupBy("payer")
        .count()
        .orderBy(desc("count"), "payer")
        .first()
    )
    return top.payer if top else None


def trace_funds(postings: DataFrame, source: int | None) -> DataFrame:
    """Return the earliest date and minimum hop count for each account reachable from `source`.

    Paths follow transfers in date order. An arrival at an account is kept unless it is dominated
    by another that is no later and has no more hops. Each iteration expands only the current
    frontier, reads only its outgoing edges and stores only new arrivals. The search has no depth
    limit and ends when the frontier is empty.
    """
    spark = postings.sparkSession
    transfers = select_transfers(postings).selectExpr(
        "payer AS node",
        "payee AS target",
        "oper_date AS departs",
        "oper_date AS arrives",
    )
    with ScratchDir(spark) as scratch:
        edges = _add_shortcut_edges(transfers.distinct(), scratch)
        frontier = create_literal_df(
            spark, [(source, date.min, 0)], "node long, since date, hops int"
        )
        visited, size = [frontier], 1
        while size:
            next_frontier = _new_arrivals(
                frontier,
                _filter_frontier_edges(edges, frontier, size),
                union_all(visited),
            )
            frontier, size = scratch.store_measured(next_frontier, count("*"))
            visited.append(frontier)
            if len(visited) > _MOST_FRONTIERS_APART:
                visited = [scratch.store(union_all(visited))]
        return materialize(
            union_all(visited)
            .groupBy(lit(source).cast("bigint").alias("source_account_rk"), "node")
            .agg(F.min("since").alias("earliest_date"), F.min("hops").alias("min_hops"))
            .filter("min_hops > 0")
            .withColumnRenamed("node", "account_rk")
        )


def _add_shortcut_edges(transfers: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the transfer edges plus shortcuts spanning 2, 4, 8 ... hops of non-branching paths.

    An account with a single payee has only one best onward edge for any arrival, so each doubling
    adds no more edges than those accounts already have. A chain can then be traversed in a
    logarithmic number of iterations.
    """
    transfers = scratch.store(transfers.selectExpr("*", "1 AS length").orderBy("node"))
    node_flags = transfers.groupBy("node").agg(
        expr("min(target) = max(target) AS is_unbranched")
    )
    single_payee_nodes = scratch.store(
        node_flags.filter("is_unbranched").select("node")
    )
    chain_edges = lookup_join(transfers, single_payee_nodes, ["node"], "left_semi")
    shortcuts, shortcut_count = scratch.store_measured(chain_edges, count("*"))
    edges, length = [transfers], 1
    # A chain of 2 * length hops has more than `length` shortcuts. Otherwise only cycles can double.
    while shortcut_count > length:
        next_shortcuts = shortcuts.toDF(
            "target", "beyond", "goes_on", "gets_there", "rest"
        )
        doubled = (
            lookup_join(
                shortcuts,
                next_shortcuts,
                ["target"],
                "inner",
                where=expr("goes_on >= arrives"),
            )
            .filter("beyond <> node")
            .groupBy("node", col("beyond").alias("target"), "departs")
            .agg(F.min("gets_there").alias("arrives"), lit(2 * length).alias("length"))
        )
        shortcuts, shortcut_count = scratch.store_measured(doubled, count("*"))
        edges.append(shortcuts)
        length *= 2
    return union_all(edges)


def _filter_frontier_edges(
    edges: DataFrame, frontier: DataFrame, size: int
) -> DataFrame:
    """Push a small frontier down as an IN filter, so the scan skips other accounts' files."""
    if size > _MOST_NAMED_NODES:
        return edges
    return edges.filter(col("node").isin({row.node for row in frontier.collect()}))


def _new_arrivals(
    frontier: DataFrame, edges: DataFrame, visited: DataFrame
) -> DataFrame:
    arrivals = (
        lookup_join(edges, frontier, ["node"], "inner", where=expr("departs >= since"))
        .groupBy(col("target").alias("node"), col("arrives").alias("since"))
        .agg(expr("min(hops + length) AS hops"), lit(True).alias("is_new"))
    )
    preceding_window = """PARTITION BY node ORDER BY since, hops, is_new
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return (
        union_all([arrivals, visited.join(arrivals, "node", "left_semi")])
        .withColumn("is_matched", expr(f"hops >= min(hops) OVER ({preceding_window})"))
        .filter("is_new AND is_matched IS NOT TRUE")
        .select("node", "since", "hops")
    )


def find_round_trips(postings: DataFrame) -> DataFrame:
    """Find same-day transfer cycles of three accounts, each listed from its smallest key.

    Each triangle is enumerated only from its lowest-degree node, by pairing that node's
    higher-degree neighbours. Their number is bounded by roughly the square root of the day's edge
    count, so a hub never pairs up all its counterparties (Suri and Vassilvitskii, 2011).
    """
    day_key = ["oper_date"]
    flows = materialize(
        select_transfers(postings)
        .groupBy(*day_key, col("payer").alias("source"), col("payee").alias("target"))
        .agg(F.sum("debet_amount").cast(TOTAL).alias("amount"))
    )
    candidate_nodes = materialize(
        add_reverse_edges(flows)
        .groupBy(*day_key, col("source").alias("node"))
        .agg(count("*").alias("degree"), count_if("is_reversed").alias("incoming"))
        .filter("incoming BETWEEN 1 AND degree - 1")
        .drop("incoming")
    )

    def alias_edges(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
        aliases = {
            "source": source_col,
            "target": target_col,
            "amount": f"from_{source_col}",
        }
        return edges.select(*day_key, *aliases).withColumnsRenamed(aliases)

    with_degrees = join_node_attributes(flows, candidate_nodes, day_key)
    to_higher_degree = expr(
        "array(source_degree, source) < array(target_degree, target)"
    )
    outgoing = alias_edges(with_degrees.filter(to_higher_degree), "a", "b")
    incoming = alias_edges(with_degrees.filter(~to_higher_degree), "c", "a")
    paths = outgoing.join(incoming, [*day_key, "a"]).filter("b <> c")
    triangles = lookup_join(
        paths, alias_edges(flows, "b", "c"), [*day_key, "b", "c"], "inner"
    )

    start_expr = "int(array_position(array(a, b, c), least(a, b, c))) - 1 AS start"
    columns = {
        "account_rk": "array(a, b, c)",
        "amount": "array(from_a, from_b, from_c)",
    }
    return triangles.selectExpr("*", start_expr).selectExpr(
        *day_key,
        *(
            f"{values}[(start + {offset}) % 3] AS {ordinal}_{name}"
            for name, values in columns.items()
            for offset, ordinal in enumerate(("first", "second", "third"))
        ),
    )
