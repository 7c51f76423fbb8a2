"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each length in one bin. The master linear program chooses how
often to use each pattern, and a knapsack subproblem over its dual prices finds improving patterns.
The LP size depends only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

_EPSILON = 1e-9
_COLUMNS_PER_ROUND = 64


def solve_cutting_stock(
    demand: Mapping[int, int],
    capacity: int,
    tolerance: float = 5e-4,
    max_rounds: int = 100,
) -> dict[tuple[int, ...], int]:
    """Return the bin count for each tuple of item lengths, packing every item exactly once.

    Column generation stops once the LP is provably within ``tolerance`` of its optimum, or after
    ``max_rounds``. Stopping early may use more bins, but the plan is still valid. The LP solution
    is rounded down, and the remaining items go into the patterns with the largest fractional parts,
    then into greedy patterns.
    """
    if not demand:
        return {}
    lengths = np.array(sorted(demand))
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining = np.array([demand[length] for length in lengths.tolist()], np.int64)
    patterns, bin_counts = solve_relaxation(
        lengths, remaining, capacity, tolerance, max_rounds
    )
    plan: Counter[tuple[int, ...]] = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        items = np.flatnonzero(pattern)
        if num_bins := int(min(max_bins, (remaining[items] // pattern[items]).min())):
            remaining[items] -= num_bins * pattern[items]
            plan[tuple(np.repeat(lengths, pattern)[::-1].tolist())] += num_bins

    floored = np.floor(bin_counts + _EPSILON)
    for index in np.flatnonzero(floored):
        allocate_bins(patterns[index], floored[index])
    for index in np.argsort(floored - bin_counts)[
        : np.count_nonzero(bin_counts - floored > _EPSILON)
    ]:
        allocate_bins(patterns[index], 1)
    while remaining.any():
        allocate_bins(_fill_longest_first(lengths, remaining, capacity), np.inf)
    return dict(plan)


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float,
    max_rounds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    ``lengths`` must be ascending. Returns ``len(lengths)`` patterns and their fractional bin counts.
    """
    basis_inverse = np.eye(len(lengths))
    bin_counts = np.zeros(len(lengths))
    patterns = np.zeros(basis_inverse.shape, np.int64)
    for position, pattern, num_bins in reversed(
        list(_greedy_basis(lengths, demand, capacity))
    ):
        _pivot(basis_inverse, _simplex_direction(basis_inverse, pattern), position)
        patterns[position], bin_counts[position] = pattern, num_bins
    lower_bound = lengths @ demand / capacity
    for _ in range(max_rounds):
        dual_prices = basis_inverse.sum(axis=0)
        columns, pattern_values = _best_patterns(lengths, dual_prices, capacity)
        # Scaling the prices so that no pattern's value exceeds 1 gives a feasible dual solution.
        lower_bound = max(lower_bound, bin_counts.sum() / pattern_values[0])
        if bin_counts.sum() <= lower_bound * (1 + tolerance + _EPSILON):
            break
        for _ in range(len(columns)):
            entering = np.argmax(pattern_values)
            if pattern_values[entering] <= 1 + _EPSILON:
                break
            direction = _simplex_direction(basis_inverse, columns[entering])
            candidates = np.flatnonzero(direction > 1e-7)
            # The epsilon breaks ratio-test ties towards the largest pivot, for numerical stability.
            leaving = candidates[
                np.argmin((bin_counts[candidates] + _EPSILON) / direction[candidates])
            ]
            step = bin_counts[leaving] / direction[leaving]
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            patterns[leaving], bin_counts[leaving] = columns[entering], step
            _pivot(basis_inverse, direction, leaving)
            dual_prices -= (pattern_values[entering] - 1) * basis_inverse[leaving]
            pattern_values = columns @ dual_prices
    return patterns, bin_counts


def _best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the knapsack pricing problem for the best pattern containing each length.

    Returns the top patterns and their values, in descending order of value.
    """
    priced_items = np.flatnonzero(dual_prices > _EPSILON)
    sizes = lengths[priced_items]
    values = dual_prices[priced_items]
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space, num_fitting in enumerate(
        np.searchsorted(sizes, range(capacity + 1), "right").tolist()
    ):
        if num_fitting:
            candidate_values = (
                best_value[free_space - sizes[:num_fitting]] + values[:num_fitting]
            )
            choice = candidate_values.argmax()
            best_value[free_space], last_item[free_space] = (
                candidate_values[choice],
                priced_items[choice],
            )
    pattern_values = dual_prices + best_value[capacity - lengths]
    seed_items = np.argsort(-pattern_values, kind="stable")[:_COLUMNS_PER_ROUND]
    columns = np.zeros((len(seed_items), len(lengths)))
    for column, item in zip(columns, seed_items):
        free_space = capacity
        while item >= 0:
            column[item] += 1
            free_space -= lengths[item]
            item = last_item[free_space]
    return columns, pattern_values[seed_items]


def _simplex_direction(basis_inverse: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Express a column in terms of the current basis."""
    nonzero = np.flatnonzero(column)
    return basis_inverse[:, nonzero] @ column[nonzero]


def _pivot(basis_inverse: np.ndarray, direction: np.ndarray, position: int) -> None:
    """Update the basis inverse in place for a column entering at ``position``."""
    pivot_row = basis_inverse[position] / direction[position]
    rows, cols = (
        np.flatnonzero(np.abs(vector) > 1e-12) for vector in (direction, pivot_row)
    )
    basis_inverse[np.ix_(rows, cols)] -= np.outer(direction[rows], pivot_row[cols])
    basis_inverse[position] = pivot_row


def _greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Yield each length's index with a pattern and the bin count that exhausts its demand.

    The patterns are linearly independent, so they form an initial basis.
    """
    remaining = demand.astype(float)
    max_counts = np.full(len(lengths), capacity)
    for _ in lengths:
        pattern = _fill_longest_first(lengths, max_counts, capacity)
        items = np.flatnonzero(pattern)
        max_bins = remaining[items] / pattern[items]
        remaining[items] = np.maximum(
            remaining[items] - max_bins.min() * pattern[items], 0
        )
        exhausted_item = items[max_bins.argmin()]
        max_counts[exhausted_item] = 0
        yield exhausted_item, pattern, max_bins.min()


def _fill_longest_first(
    lengths: np.ndarray, max_counts: np.ndarray, free_space: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    while len(
        candidates := np.flatnonzero((lengths <= free_space) & (pattern < max_counts))
    ):
        item = candidates[-1]
        pattern[item] = min(max_counts[item], free_space // lengths[item])
        free_space -= pattern[item] * lengths[item]
    return pattern
