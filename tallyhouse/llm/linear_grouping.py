"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

Large lengths are rounded up within equal-cardinality groups to reduce the number of distinct sizes.
A linear program chooses how often to use each configuration of sizes. Its slots are filled with the
actual lengths, and the remaining pieces are packed by best-fit decreasing. Identical bins are
processed together, so runtime and plan size depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np

# Relative optimality gap at which the LP solver stops.
_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 1e-9
_PRICING_ROUNDS_PER_SIZE = 50
_MAX_CANDIDATE_COLUMNS = 24


class BinGroup(NamedTuple):
    """A group of `copies` identical bins, with `contents` as (length, repeats) pairs."""

    free: int
    copies: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, repeats: int, copies: int) -> BinGroup:
        return BinGroup(
            self.free - length * repeats, copies, (*self.contents, (length, repeats))
        )


def plan_bins(
    counts: Mapping[int, int], capacity: int, num_groups: int, small_share: float
) -> list[BinGroup]:
    """Build a packing plan for `counts[length]` pieces of each length.

    Pieces up to `small_share` of the capacity count as small and are excluded from the LP.
    """
    large_counts = {
        length: n for length, n in counts.items() if small_share < length / capacity < 1
    }
    remaining = Counter(
        {length: n for length, n in counts.items() if length not in large_counts}
    )
    lengths_by_size = group_lengths(large_counts, num_groups)
    demand = {
        size: length_counts.total() for size, length_counts in lengths_by_size.items()
    }
    plan = []
    for sizes, copies in solve_configuration_lp(demand, capacity):
        plan.extend(_fill_configuration(sizes, int(copies), lengths_by_size, capacity))
    remaining = sum(lengths_by_size.values(), remaining)

    # Rounding leaves gaps that may be too small for any piece. With many small pieces, it is
    # better to keep only the full bins and repack everything else with best-fit decreasing.
    to_repack = remaining.copy()
    for bins in (bins for bins in plan if bins.free):
        for length, repeats in bins.contents:
            to_repack[length] += repeats * bins.copies
    full_bins = [bins for bins in plan if not bins.free]
    candidates = best_fit_decreasing(plan, remaining, capacity), best_fit_decreasing(
        full_bins, to_repack, capacity
    )
    return min(candidates, key=lambda candidate: sum(bins.copies for bins in candidate))


def group_lengths(counts: Mapping[int, int], num_groups: int) -> dict[int, Counter]:
    """Split the sorted pieces into equal-cardinality groups, keyed by their maximum length."""
    cardinality = ceil(sum(counts.values()) / num_groups)
    lengths_by_size: dict[int, Counter] = defaultdict(Counter)
    size = free_slots = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                size, free_slots = length, cardinality
            assigned = min(remaining, free_slots)
            lengths_by_size[size][length] += assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return lengths_by_size


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Solve the bin packing LP relaxation and return (sizes, copies) for each configuration.

    Uses the revised simplex method with column generation, pricing new columns by solving a
    knapsack problem (Gilmore and Gomory, 1961). Every iterate satisfies the full demand.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    max_per_bin = capacity // sizes
    basis = [
        [size] * repeats for size, repeats in zip(sizes.tolist(), max_per_bin.tolist())
    ]
    basis_inv = np.diag(1 / max_per_bin)
    # Perturb each demand slightly, since equal demands would cause pivot ties and cycling.
    perturbations = np.random.default_rng(0).random(len(sizes)) / 1000
    copies = (np.array([demand[size] for size in sizes]) + perturbations) / max_per_bin
    for _ in range(_PRICING_ROUNDS_PER_SIZE * len(sizes)):
        candidates = list(_find_best_knapsacks(sizes, basis_inv.sum(axis=0), capacity))
        if not candidates:
            break
        for entering in candidates:
            direction = basis_inv[:, entering].sum(axis=1)
            if direction.sum() <= 1 + _TOLERANCE:
                continue
            eligible_rows = np.flatnonzero(direction > _ROUNDING_TOLERANCE)
            leaving = eligible_rows[
                np.argmin(copies[eligible_rows] / direction[eligible_rows])
            ]
            step = copies[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _ROUNDING_TOLERANCE)
            copies -= step * direction
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            copies[leaving], basis_inv[leaving], basis[leaving] = (
                step,
                pivot_row,
                sizes[entering].tolist(),
            )
    return list(zip(basis, copies.tolist()))


def _find_best_knapsacks(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Yield the top configurations whose dual value exceeds one bin, as indices into `sizes`."""
    # Negative capacities index into the second half, where -inf marks them as infeasible.
    values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.zeros(capacity + 1, int)
    for min_capacity in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(min_capacity, min(min_capacity + sizes[0], capacity + 1))
        num_fitting = np.searchsorted(sizes, capacities[-1], "right")
        candidate_values = (
            values[capacities[:, None] - sizes[:num_fitting]]
            + dual_prices[:num_fitting]
        )
        last_item[capacities] = candidate_values.argmax(axis=1)
        values[capacities] = candidate_values.max(axis=1, initial=0)
    best_with_item = dual_prices + values[capacity - sizes]
    for first_item in np.argsort(-best_with_item)[:_MAX_CANDIDATE_COLUMNS]:
        if best_with_item[first_item] > 1 + _TOLERANCE:
            selected = [first_item]
            remaining = capacity - sizes[first_item]
            while values[remaining] > 0:
                selected.append(last_item[remaining])
                remaining -= sizes[last_item[remaining]]
            yield selected


def _fill_configuration(
    sizes: list[int], copies: int, lengths_by_size: Mapping[int, Counter], capacity: int
) -> list[BinGroup]:
    """Fill a configuration's slots with actual lengths, decrementing `lengths_by_size` in place."""
    filled = [BinGroup(capacity, copies)]
    for size in sorted(sizes, reverse=True):
        filled = [
            subgroup
            for bins in filled
            for subgroup in _add_piece_to_bins(bins, lengths_by_size[size])
        ]
    return [bins for bins in filled if bins.contents]


def _add_piece_to_bins(bins: BinGroup, length_counts: Counter) -> Iterator[BinGroup]:
    unfilled = bins.copies
    for length, available in length_counts.items():
        if assigned := min(available, unfilled):
            length_counts[length] -= assigned
            unfilled -= assigned
            yield bins.adding(length, 1, assigned)
    if unfilled:
        yield bins._replace(copies=unfilled)


def best_fit_decreasing(
    plan: list[BinGroup], counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Assign each piece, longest first, to the fullest bin it fits in, or else to a new bin."""
    plan = sorted([*plan, BinGroup(capacity, sum(counts.values()))])
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = plan.pop(bisect_left(plan, (length,)))
            repeats = min(best_fit.free // length, remaining)
            bins_used = min(best_fit.copies, remaining // repeats)
            insort(plan, best_fit.adding(length, repeats, bins_used))
            if bins_used < best_fit.copies:
                insort(plan, best_fit._replace(copies=best_fit.copies - bins_used))
            remaining -= bins_used * repeats
    return [bins for bins in plan if bins.contents]
