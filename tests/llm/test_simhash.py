from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import regex
from xxhash import xxh64_intdigest

from tallyhouse.llm import golay
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from tallyhouse.operators.scratch import ScratchDir
from tests.llm.support import documents, nulls_first, make_edge_case_rows, generate_text
from tests.support import make_df, rows_of


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    lowered = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def is_within_hamming_distance(left: int, right: int, max_distance: int = 4) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def find_near_duplicate_components(
    fingerprints, max_distance: int = 4
) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        (pair for pair in pairs if is_within_hamming_distance(*pair, max_distance)),
    )


def test_golay_decoding_returns_exactly_the_codewords_within_four_bits():
    codewords = golay.codewords()
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(2**23, size=500)
    expected = np.argwhere(np.bitwise_count(words[:, None] ^ codewords) <= 4)
    assert sorted(zip(*golay.find_nearby_codewords(words))) == list(
        map(tuple, expected)
    )


@pytest.mark.parametrize(
    "method, finish_early",
    [
        (SimHash(), False),
        (SimHash(max_distance=3), True),
        (SimHash(tile_rows=16), False),
    ],
)
def test_spanning_edges_match_brute_force_components(spark, method, finish_early):
    rng, fingerprints = Random(0), set()
    segments = range(0, 22), range(22, 43), range(43, 64)
    for error_counts in 4 * [
        error_counts
        for error_counts in product(range(6), repeat=3)
        if sum(error_counts) <= 5
    ]:
        original = rng.getrandbits(64)
        flipped_bits = [
            bit
            for bits, count in zip(segments, error_counts)
            for bit in rng.sample(bits, count)
        ]
        fingerprints |= {
            to_signed_int64(original),
            to_signed_int64(original ^ sum(1 << bit for bit in flipped_bits)),
        }
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.add(
            to_signed_int64(original ^ sum(1 << bit for bit in flipped_bits))
        )

    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = find_spanning_edges(
        fingerprints_df, method, ScratchDir(spark), finish_early
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == find_near_duplicate_components(fingerprints, method.max_distance)
    assert len(edges) < 20 * len(fingerprints)


def test_finds_chain_and_star_components_split_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2)]
    )
    edges_df = make_df(spark, "source long, target long", edges)
    component_by_node = dict(
        connected_components(edges_df, ScratchDir(spark), links_per_task=100).collect()
    )
    assert reference_connected_components(
        component_by_node, component_by_node.items()
    ) == reference_connected_components(component_by_node, edges)
    assert (len(component_by_node), len(set(component_by_node.values()))) == (403, 3)


def test_assigns_min_doc_id_and_keeps_one_document_per_component(spark):
    near_duplicate_rows = [
        (100 + n, f"{generate_text('edited', 900)} {generate_text(n, n)}", "aa")
        for n in range(12)
    ]
    rows = make_edge_case_rows() + near_duplicate_rows
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    component_doc_ids = {
        member: [
            row[0]
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in component
        ]
        for component in find_near_duplicate_components(fingerprints)
        for member in component
    }
    assert (
        len(set(fingerprints[-12:])) > 3
        and len(component_doc_ids[fingerprints[-12]]) > 6
    )

    expected = Counter(
        (
            row[0],
            fingerprint,
            min(set(component_doc_ids[fingerprint]) - {None}, default=None),
        )
        for row, fingerprint in zip(rows, fingerprints)
    )
    docs_df = documents(spark, rows)
    assert rows_of(find_near_duplicates(docs_df)) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = (
        min(component_doc_ids[min(component)], key=nulls_first)
        for component in find_near_duplicate_components(fingerprints)
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_max_distance_not_covered_by_blocking_keys():
    with pytest.raises(ValueError):
        SimHash(max_distance=5)
