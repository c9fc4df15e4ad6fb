"""Tests that graph algorithms are independent of block count and avoid per-iteration edge joins."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.network import blocks, communities, flows, groups
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.schemas import POSTINGS
from tests.support import make_df, jan, get_physical_plan, rows_of
from tests.test_network import HUB_ACCOUNT, brute_force_rank, make_payment


@pytest.fixture
def passes(monkeypatch) -> list[str]:
    """Force small graphs to be partitioned into blocks and capture each iteration's physical plan."""
    plans = []
    original_store = ScratchDir.store_measured

    def capture_and_store(scratch, df, measure):
        if "block" in df.columns:
            plans.append(get_physical_plan(df))
        return original_store(scratch, df, measure)

    monkeypatch.setattr(blocks, "_FEWEST_EDGES", 32)
    monkeypatch.setattr(ScratchDir, "store_measured", capture_and_store)
    return plans


def test_numpy_xxhash64_matches_spark(spark):
    keys = [0, 1, -1, 7001, 2**63 - 1, -(2**63)]
    hashed_df = make_df(spark, "key long", zip(keys)).select("key", xxhash64("key"))
    assert dict(hashed_df.collect()) == dict(zip(keys, blocks.xxhash64(np.array(keys))))


def test_block_size_is_bounded_for_any_edge_count():
    assert all(blocks._block_size(10**power, 12) <= 2**22 for power in range(13))


def test_community_detection_avoids_per_iteration_edge_joins(spark, passes):
    cliques = [range(first, first + 5) for first in (-3, 100, 2**40, 2**63 - 5)]
    rows = [
        make_payment(a, b)
        for clique in cliques
        for a in clique
        for b in clique
        if a < b
    ]
    communities_df = communities.detect_communities(
        make_df(
            spark,
            POSTINGS,
            [*rows, make_payment(HUB_ACCOUNT, 100), make_payment(50, 50)],
        )
    )
    expected = [
        (n, c[0], 5, 0.8 if n in (HUB_ACCOUNT, 100) else 1.0)
        for c in cliques
        for n in c
    ]
    assert rows_of(communities_df) == dict.fromkeys([*expected, (50, 50, 1, 1.0)], 1)
    assert passes and not any("Join" in plan for plan in passes)


def test_strongly_connected_components_avoid_per_iteration_edge_joins(spark, passes):
    rows = [make_payment(n, (n + 1) % 8) for n in range(8)] + [
        make_payment(HUB_ACCOUNT, n) for n in range(100, 180)
    ]
    rows += [make_payment(1, 2, 32), make_payment(2, 1, 32), make_payment(2, 3, 32)]
    expected = [(jan(1), n, 0, 8) for n in range(8)] + [
        (jan(32), n, 1, 2) for n in (1, 2)
    ]
    components_df = groups.find_strongly_connected_components(
        make_df(spark, POSTINGS, rows)
    )
    assert rows_of(components_df) == dict.fromkeys(expected, 1)
    assert passes and not any("Join" in plan for plan in passes)


def test_page_rank_avoids_per_iteration_edge_joins(spark, passes):
    random = Random(3)
    rows = [
        make_payment(random.randrange(30), random.randrange(40)) for _ in range(120)
    ] + [make_payment(-1, -1)]
    scores = dict(
        flows.page_rank(make_df(spark, POSTINGS, rows), iterations=3).collect()
    )
    assert scores == pytest.approx(brute_force_rank(rows, 3), rel=1e-10)
    assert len(passes) == 3 and not any("Join" in plan for plan in passes)
