"""Build edge lists and join node attributes onto them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.operators.joins import lookup_join


def links(postings: DataFrame) -> DataFrame:
    """Return undirected edges (source <= target), weighted by posting count in both directions."""
    endpoints = "credit_account_rk, debet_account_rk"
    pairs = postings.selectExpr(
        f"least({endpoints}) AS source", f"greatest({endpoints}) AS target"
    )
    return pairs.groupBy("source", "target").agg(count("*").alias("weight"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of each edge, flagged with `is_reversed`. Self-loops appear twice."""
    return edges.selectExpr(
        "* EXCEPT (source, target)",
        "stack(2, source, target, false, target, source, true) AS (source, target, is_reversed)",
    )


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join the columns of `nodes` onto both edge endpoints, prefixed `source_` and `target_`.

    `nodes` is keyed by `node` and the `group_cols` that identify independent graphs. Edges with an
    endpoint missing from `nodes` are dropped.
    """
    attribute_cols = [
        name for name in nodes.columns if name not in ("node", *group_cols)
    ]
    joined = edges
    for endpoint in ("source", "target"):
        prefixed = nodes.withColumnsRenamed(
            {"node": endpoint} | {name: f"{endpoint}_{name}" for name in attribute_cols}
        )
        joined = lookup_join(
            joined, prefixed, [*group_cols, endpoint], "inner", keys_from=edges
        )
    return joined
