"""Compare graph algorithms with brute force on a hub, long chains, cycles and isolated nodes."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise
from random import Random

import pytest

from tallyhouse.network import communities, flows, groups, similarity
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.schemas import POSTINGS
from tallyhouse.sources.dataset import read_table
from tests.support import make_df, jan, rows_of

HUB_ACCOUNT = 0


def make_payment(payer, payee, day=1, amount=1):
    return (jan(day), payee, payer, amount, amount)


@pytest.fixture(scope="module")
def postings():
    rng = Random(6)
    amounts = [1] * 8 + [0, -1, None]
    rows = [
        make_payment(
            *rng.sample([rng.choice([HUB_ACCOUNT, n]), rng.randrange(150)], 2),
            day,
            amount,
        )
        for n in range(150)
        for day, amount in [(rng.randint(1, 45), rng.choice(amounts)) for _ in range(2)]
    ]
    cycle = rng.sample(range(1000, 1070), 70)
    rows += [make_payment(a, b) for a, b in pairwise([*cycle, cycle[0]])]
    rows += [make_payment(n + 1, n) for n in range(2000, 2100)]
    for start in range(3000, 3018, 3):
        rows += [make_payment(start + n, start + (n + 1) % 3) for n in range(3)] + [
            make_payment(start, start + 3)
        ]
    return rows + [
        make_payment(-7, -7),
        make_payment(-7, -7),
        make_payment(-(2**63), 2**63 - 1),
        make_payment(2**63 - 1, -(2**63)),
    ]


def find_reachable_nodes(start, neighbours) -> set:
    visited, queue = {start}, [start]
    for node in queue:
        queue += neighbours[node] - visited
        visited |= neighbours[node]
    return visited


def extract_transfers(postings):
    return [
        (day, a, b) for day, b, a, _, amount in postings if a != b and (amount or 0) > 0
    ]


def test_connected_components(spark, postings):
    neighbours = defaultdict(set)
    for _, a, b, *_ in postings:
        neighbours[a].add(b)
        neighbours[b].add(a)
    expected = Counter(
        (
            node,
            min(component),
            len(component),
            sum(row[1] in component for row in postings),
        )
        for node in neighbours
        for component in [find_reachable_nodes(node, neighbours)]
    )
    assert (
        rows_of(groups.find_connected_components(make_df(spark, POSTINGS, postings)))
        == expected
    )


def test_strongly_connected_components(spark, postings):
    payees = defaultdict(set)
    payers = defaultdict(set)
    for day, a, b in extract_transfers(postings):
        month = day.replace(day=1)
        payees[month, a].add((month, b))
        payers[month, b].add((month, a))
    expected = Counter(
        (*node, min(component)[1], len(component))
        for node in list(payees)
        if len(
            component := find_reachable_nodes(node, payees)
            & find_reachable_nodes(node, payers)
        )
        > 1
    )
    assert (
        rows_of(
            groups.find_strongly_connected_components(
                make_df(spark, POSTINGS, postings)
            )
        )
        == expected
    )


def brute_force_rank(postings, iterations) -> dict:
    nodes = {account for row in postings for account in row[1:3]}
    edges = [(a, b) for _, b, a, *_ in postings if a != b]
    out_degree = Counter(a for a, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for a, b in edges:
            next_scores[b] += 0.85 * scores[a] / out_degree[a]
        scores = next_scores
    return scores


def test_page_rank(spark, postings):
    scores = dict(flows.page_rank(make_df(spark, POSTINGS, postings)).collect())
    assert scores == pytest.approx(brute_force_rank(postings, 20), rel=1e-10)


@pytest.mark.usefixtures("nothing_is_small")
def test_page_rank_with_state_too_large_to_broadcast(spark, postings):
    skewed_postings = postings + [
        make_payment(HUB_ACCOUNT, n) for n in range(5000, 8000)
    ]
    scores = dict(
        flows.page_rank(
            make_df(spark, POSTINGS, skewed_postings), iterations=3
        ).collect()
    )
    assert scores == pytest.approx(brute_force_rank(skewed_postings, 3), rel=1e-10)


def brute_force_trace(postings) -> Counter:
    transfers = extract_transfers(postings)
    hops = {(HUB_ACCOUNT, date.min): 0}
    queue = [(HUB_ACCOUNT, date.min)]
    for node, arrival_date in queue:
        for arrival in {
            (b, day) for day, a, b in transfers if a == node and day >= arrival_date
        } - set(hops):
            hops[arrival] = hops[node, arrival_date] + 1
            queue.append(arrival)
    arrivals = defaultdict(list)
    for (node, day), hop_count in hops.items():
        arrivals[node].append((day, hop_count))
    return Counter(
        (HUB_ACCOUNT, node, *map(min, zip(*arrivals[node])))
        for node in arrivals
        if node != HUB_ACCOUNT
    )


def test_trace_funds(spark, postings):
    postings_df = make_df(spark, POSTINGS, postings)
    actual = flows.trace_funds(postings_df, flows.find_top_payer(postings_df))
    assert rows_of(actual) == brute_force_trace(postings)


def test_trace_funds_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    chain = [
        make_payment(n, n + 1, day) for n in range(1000) for day in (1 + n // 100, 20)
    ]
    postings = [
        *chain,
        make_payment(HUB_ACCOUNT, 600, 15),
        make_payment(1000, 990, 20),
        make_payment(800, 2000, 5),
    ]
    calls, new_arrivals = [], flows._new_arrivals
    monkeypatch.setattr(
        flows, "_new_arrivals", lambda *args: calls.append(1) or new_arrivals(*args)
    )
    actual = flows.trace_funds(make_df(spark, POSTINGS, postings), HUB_ACCOUNT)
    assert rows_of(actual) == brute_force_trace(postings)
    assert len(calls) <= 20


def test_high_degree_counterparties_generate_few_candidate_pairs(spark):
    rng, accounts = Random(1), range(1000, 9000)
    edges = [
        (account, party) for account in accounts for party in rng.sample(range(200), 10)
    ]
    edges_df = make_df(
        spark, "source long, target long", edges + [edge[::-1] for edge in edges]
    )
    assert (
        0
        < similarity.generate_candidate_pairs(
            edges_df, 60, 10, ScratchDir(spark)
        ).count()
        < len(edges)
    )


def test_similar_accounts_finds_all_matching_pairs(spark):
    rng = Random(7)
    neighbours = {}
    for base_account in range(0, 300, 6):
        base = rng.sample(range(1000, 1150), rng.choice([9, 10, 12, 16, 40]))
        for variant in range(base_account, base_account + 6):
            subset = rng.sample(base, len(base) - rng.randint(0, len(base) // 3))
            neighbours[variant] = {
                *subset,
                *rng.sample(range(1000, 1150), rng.randint(0, 3)),
                999,
            }
    eligible = [account for account in neighbours if len(neighbours[account]) >= 10]
    expected = Counter(
        (a, b, intersection_size, intersection_size / union_size)
        for a, b in combinations(eligible, 2)
        for intersection_size, union_size in [
            (len(neighbours[a] & neighbours[b]), len(neighbours[a] | neighbours[b]))
        ]
        if 5 * intersection_size >= 3 * union_size
    )
    assert any(row[3] == 0.6 for row in expected)
    rows = [
        make_payment(*rng.sample([account, p], 2))
        for account in neighbours
        for p in neighbours[account]
    ]
    assert (
        rows_of(similarity.similar_accounts(make_df(spark, POSTINGS, rows * 2)))
        == expected
    )


@pytest.mark.parametrize("percent, fewest", [(35, 3), (90, 10)])
def test_similar_accounts_with_varied_degrees_and_custom_thresholds(
    spark, percent, fewest
):
    rng, neighbours = Random(2), defaultdict(set)
    for account in range(120):
        pool = range(
            1000 * (1 + account % 6), 1000 * (1 + account % 6) + 5 * 2 ** (account % 6)
        )
        for party in rng.sample(
            pool, round(len(pool) * rng.choice([0.4, 0.6, 0.95, 1]))
        ):
            neighbours[account].add(party)
            neighbours[party].add(account)
    eligible = sorted(
        account for account in neighbours if len(neighbours[account]) >= fewest
    )
    expected = [
        (a, b)
        for a, b in combinations(eligible, 2)
        if 100 * len(neighbours[a] & neighbours[b])
        >= percent * len(neighbours[a] | neighbours[b])
    ]
    postings_df = make_df(
        spark, POSTINGS, [make_payment(a, b) for a in range(120) for b in neighbours[a]]
    )
    actual = similarity.similar_accounts(postings_df, percent, fewest).collect()
    assert sorted(row[:2] for row in actual) == expected


def test_community_detection_recovers_planted_communities_despite_hub(spark):
    rng = Random(8)
    members = [
        n for cluster in range(1, 13) for n in range(100 * cluster, 100 * cluster + 20)
    ]
    rows = [
        make_payment(n, n // 100 * 100 + rng.randrange(20))
        for n in members
        for _ in range(8)
    ]
    rows += [
        make_payment(n, payee)
        for n in members
        for payee in (HUB_ACCOUNT, HUB_ACCOUNT, HUB_ACCOUNT, rng.choice(members))
    ]
    actual = communities.detect_communities(
        make_df(spark, POSTINGS, [*rows, make_payment(5, 5)])
    ).collect()

    by_account = {row.account_rk: row for row in actual}
    assert len(actual) == len(by_account) == len(members) + 2
    assert by_account[5][1:] == (5, 1, 1.0)
    label_pairs = {(n // 100, by_account[n].community_id) for n in members}
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 12


def test_community_detection_converges_to_high_modularity(spark, datasets):
    postings = read_table(spark, str(datasets / "sf0.01"), POSTINGS)
    community_ids = dict(
        communities.detect_communities(postings)
        .select("account_rk", "community_id")
        .collect()
    )
    edges = [(community_ids[a], community_ids[b]) for _, a, b, *_ in postings.collect()]
    volumes = Counter(community for edge in edges for community in edge)
    expected_internal_share = sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )
    assert sum(a == b for a, b in edges) / len(edges) - expected_internal_share >= 0.45


def test_self_transfers_and_null_amounts_give_empty_results(spark):
    postings_df = make_df(
        spark, POSTINGS, [make_payment(1, 1), make_payment(1, 2, amount=None)]
    )
    assert groups.find_strongly_connected_components(postings_df).isEmpty()
    assert flows.trace_funds(postings_df, flows.find_top_payer(postings_df)).isEmpty()
    assert flows.find_round_trips(postings_df).isEmpty()
