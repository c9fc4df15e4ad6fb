"""Find accounts with similar counterparty sets (set similarity join)."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.network.edges import add_reverse_edges, join_node_attributes, links
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running
from tallyhouse.operators.scratch import ScratchDir, materialize

_PARTIES_PER_SIGNATURE = 3


def similar_accounts(
    postings: DataFrame, min_percent: int = 60, min_parties: int = 10
) -> DataFrame:
    """Return all account pairs whose counterparty sets have a Jaccard similarity of at least
    `min_percent` percent. Both accounts must have at least `min_parties` counterparties.

    Candidate pairs are verified with joins, so no counterparty list has to fit in memory.
    """
    with ScratchDir(postings.sparkSession) as scratch:
        pairs = links(postings).filter("source < target")
        edges = scratch.store(add_reverse_edges(pairs).select("source", "target"))
        candidates = generate_candidate_pairs(edges, min_percent, min_parties, scratch)
        small_edges, large_edges = (
            edges.withColumnRenamed("source", side) for side in ("small", "large")
        )
        large_edges = lookup_join(
            large_edges, candidates.select("large"), ["large"], "left_semi"
        )
        return materialize(
            lookup_join(small_edges, candidates, ["small"], "inner")
            .join(large_edges, ["large", "target"], "left_semi")
            .groupBy("small", "large", "sizes")
            .agg(count("*").alias("shared"))
            .filter(f"shared * 100 >= (sizes - shared) * {min_percent}")
            .selectExpr(
                "least(small, large) AS low_account_rk",
                "greatest(small, large) AS high_account_rk",
                "shared",
                "shared / (sizes - shared) AS similarity",
            )
        )


def generate_candidate_pairs(
    edges: DataFrame, min_percent: int, min_parties: int, scratch: ScratchDir
) -> DataFrame:
    """Return candidate (`small`, `large`) account pairs and summed `sizes`, with no false negatives.

    Each account's counterparties are sorted by ascending frequency and hashed into small groups.
    The prefixes of two similar accounts overlap enough that three shared counterparties fall into
    the same group (k-wise prefix filtering: Wang et al., 2016). Accounts are therefore joined on
    triples, which stay selective even if every individual counterparty is frequent. Skewed
    triples are salted, never dropped.
    """
    degrees = scratch.store(edges.groupBy("source").count().toDF("node", "size"))
    eligible_edges = join_node_attributes(edges, degrees).filter(
        f"source_size >= {min_parties}"
    )
    ranked_edges = scratch.store(
        running(
            eligible_edges, ["source"], ["target_size", "target"], {"place": lit(1)}
        ).selectExpr("source", "source_size AS size", "target", "place")
    )
    signature_size = min(
        _PARTIES_PER_SIGNATURE, max(ceil(min_parties * min_percent / 100), 1)
    )

    def log2_group_count(overlap: str) -> str:
        """Build SQL for log2 of the group count, given the overlap the large account requires."""
        return f"length(bin({overlap} div {signature_size + 1})) - 1"

    # A small account needs the group count of every large one whose required overlap it can meet.
    min_log2 = log2_group_count(f"size * {min_percent} div 100")
    max_log2 = log2_group_count("size")
    large_side = ranked_edges.selectExpr(
        "*", "true AS is_large", f"{min_log2} AS doublings"
    )
    small_side = ranked_edges.selectExpr(
        "*",
        "false AS is_large",
        f"explode(sequence({min_log2}, {max_log2})) AS doublings",
    )
    # Upper bound on the overlap if the last required prefix match is at this position.
    max_overlap = f"size - place + {signature_size - 1} * groups + 1"
    scaled_threshold = f"size * {2 * min_percent}"
    signatures = (
        union_all([large_side, small_side])
        .withColumn("groups", expr("shiftleft(1L, doublings)"))
        .filter(
            f"({max_overlap}) * if(is_large, 200, {100 + min_percent}) >= {scaled_threshold}"
        )
        .groupBy(
            "source",
            "size",
            "is_large",
            "groups",
            expr("pmod(xxhash64(target), groups)"),
        )
        .agg(expr("sort_array(collect_list(target)) AS rest"))
        .withColumn("signature", col("groups"))
    )
    for _ in range(signature_size):
        signatures = signatures.selectExpr("*", "posexplode(rest)").selectExpr(
            "source",
            "size",
            "is_large",
            "xxhash64(signature, col) AS signature",
            "slice(rest, pos + 2, size(rest)) AS rest",
        )
    signatures = scratch.store(signatures.drop("rest"))

    small, large = (
        signatures.filter(predicate).selectExpr(
            "signature", f"source AS {side}", f"size AS {side}_size"
        )
        for side, predicate in (("small", "NOT is_large"), ("large", "is_large"))
    )
    size_filter = expr(
        "array(small_size, small) < array(large_size, large)"
        f" AND small_size * 100 >= large_size * {min_percent}"
    )
    matches = lookup_join(large, small, ["signature"], "inner", where=size_filter)
    pairs = matches.selectExpr("small", "large", "small_size + large_size AS sizes")
    return scratch.store(pairs.distinct())
