"""Solve the cutting-stock problem for a histogram of sizes by column generation (Gilmore and Gomory, 1961).

The problem scales with the number of distinct sizes, not the number of items. A few thousand sizes are tractable
because the simplex method starts from a good basis and each knapsack table prices many columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

# Stop when the bin count is provably within this relative gap, or half a bin, of the LP optimum.
# Column generation tails off slowly, so the allowed gap grows by _TOLERANCE every _TABLES_PER_STEP knapsack tables.
_TOLERANCE = 1e-4
_TABLES_PER_STEP = 10
_ZERO = 1e-9
_COLUMNS_PER_TABLE = 64


def choose_patterns(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows of item counts per distinct size) and the bin count for each, covering all demands.

    `sizes` must be in ascending order. The LP solution is rounded down and the few remaining items are packed by best fit.
    """
    if len(sizes) == 0:
        return np.zeros((0, 0), np.int32), np.zeros(0, np.int64)
    patterns, counts = solve_relaxation(sizes, demands, capacity)
    counts = np.floor(counts + _ZERO).astype(np.int64)
    patterns = patterns[counts > 0]
    counts = counts[counts > 0]
    residual_patterns = _best_fit_decreasing(
        sizes, np.maximum(demands - counts @ patterns, 0), capacity
    )
    return np.vstack([patterns, residual_patterns]), np.concatenate(
        [counts, np.ones(len(residual_patterns), np.int64)]
    )


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the bin count in the LP relaxation, using the revised simplex method with knapsack pricing."""
    # Perturb the demands to break ties in the ratio test, which could make the simplex method cycle.
    patterns, counts = _build_initial_basis(
        sizes,
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes))),
        capacity,
    )
    basis_inverse = np.linalg.inv(patterns.T)
    lower_bound = sizes @ demands / capacity
    prices = basis_inverse.sum(axis=0)
    for n_tables in itertools.count():
        knapsack = Knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, counts.sum() / knapsack.value)
        if counts.sum() - lower_bound <= max(
            0.5, _TOLERANCE * (1 + n_tables // _TABLES_PER_STEP) * lower_bound
        ):
            return patterns, np.maximum(basis_inverse @ demands, 0)
        for pattern in knapsack.good_patterns(_COLUMNS_PER_TABLE):
            items = np.flatnonzero(pattern)
            if (gain := prices[items] @ pattern[items] - 1) > _ZERO:
                direction = basis_inverse[:, items] @ pattern[items]
                positive = np.flatnonzero(direction > _ZERO)
                nonzero = np.flatnonzero(np.abs(direction) > _ZERO**1.5)
                leaving = positive[np.argmin(counts[positive] / direction[positive])]
                step = counts[leaving] / direction[leaving]
                pivot_row = basis_inverse[leaving] / direction[leaving]
                counts = np.maximum(counts - step * direction, 0)
                prices = prices - gain * pivot_row
                basis_inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
                patterns[leaving], counts[leaving], basis_inverse[leaving] = (
                    pattern,
                    step,
                    pivot_row,
                )


class Knapsack:
    """Dynamic programming solution to the unbounded knapsack problem for every capacity up to the bin size."""

    def __init__(self, sizes: np.ndarray, prices: np.ndarray, capacity: int):
        self._sizes = sizes
        self._prices = prices
        self._capacity = capacity
        self._best = np.zeros(capacity + 1)
        self._last_item = np.full(capacity + 1, -1)
        for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
            # Skip items dominated by a combination of smaller ones. Try the rest in multiples of 1, 2, 4, ...
            while size <= capacity and price > self._best[size] + _ZERO**1.5:
                candidate_values = self._best[:-size] + price
                np.putmask(
                    self._last_item[size:], candidate_values > self._best[size:], item
                )
                np.maximum(self._best[size:], candidate_values, out=self._best[size:])
                size, price = 2 * size, 2 * price
        self.value = self._best[capacity]

    def good_patterns(self, max_patterns: int) -> Iterator[np.ndarray]:
        """Yield the best pattern containing each item, highest value first, up to `max_patterns`."""
        values = self._prices + self._best[self._capacity - self._sizes]
        for item in np.argsort(-values, kind="stable")[:max_patterns]:
            pattern = np.zeros(len(self._sizes), np.int32)
            free_space = self._capacity
            while item >= 0:
                pattern[item] += 1
                free_space -= self._sizes[item]
                item = self._last_item[free_space]
            yield pattern


def _build_initial_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build patterns greedily, largest items first, using each until the demand for one of its sizes is met."""
    patterns = np.zeros((len(sizes), len(sizes)), np.int32)
    counts = np.zeros(len(sizes))
    unmet_demand = demands.copy()
    active_items = np.arange(len(sizes))
    for i, pattern in enumerate(patterns):
        free_space = capacity
        active_sizes = sizes[active_items]
        while n_fitting := np.searchsorted(active_sizes, free_space, "right"):
            pattern[active_items[n_fitting - 1]], free_space = divmod(
                free_space, active_sizes[n_fitting - 1]
            )
        items = np.flatnonzero(pattern)
        limiting_item = items[np.argmin(unmet_demand[items] / pattern[items])]
        counts[i] = max(unmet_demand[limiting_item], 0) / pattern[limiting_item]
        unmet_demand = unmet_demand - counts[i] * pattern
        active_items = active_items[active_items != limiting_item]
    return patterns, counts


def _best_fit_decreasing(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Pack each item, largest first, into the fullest bin that fits it, and return one pattern per bin."""
    patterns, free_space = [], np.zeros(0, np.int64)
    for item in np.argsort(-sizes):
        for _ in range(demands[item]):
            if not (free_space >= sizes[item]).any():
                patterns.append(np.zeros(len(sizes), np.int32))
                free_space = np.append(free_space, capacity)
            best_bin = np.where(
                free_space >= sizes[item], free_space, capacity + 1
            ).argmin()
            patterns[best_bin][item] += 1
            free_space[best_bin] -= sizes[item]
    return np.array(patterns, np.int32).reshape(-1, len(sizes))
