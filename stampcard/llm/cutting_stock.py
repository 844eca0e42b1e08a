"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so the runtime does not depend on the number of items. A
pattern specifies how many items of each size are packed into one bin.
"""

import numpy as np

TOLERANCE = 1e-7
MAX_GAP_BINS = 0.1
MAX_PRICING_PASSES = 1000


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size.

    ``sizes`` must be in ascending order.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, sub_capacity, "right")
        candidate_values = (
            prices[:n_feasible] + best_values[sub_capacity - sizes[:n_feasible]]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_values[sub_capacity] = candidate_values[best_idx]
            best_patterns[sub_capacity] = best_patterns[sub_capacity - sizes[best_idx]]
            best_patterns[sub_capacity, best_idx] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(available)[::-1]:
        if sizes[i] <= free_capacity:
            pattern[i] = min(available[i], free_capacity // sizes[i])
            free_capacity -= pattern[i] * sizes[i]
    return pattern


class _SimplexBasis:
    """Revised simplex basis for minimizing the bin count subject to meeting the demand exactly."""

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        """Start from greedy patterns. Each exhausts one size, so they are linearly independent."""
        # Perturb the demand slightly to prevent cycling among degenerate bases.
        remaining = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
        has_demand = np.ones(len(sizes), bool)
        self.patterns = np.zeros((len(sizes), len(sizes)))
        self.copies = np.zeros(len(sizes))
        for i in range(len(sizes)):
            pattern = _build_greedy_pattern(sizes, has_demand * capacity, capacity)
            nonzero = np.flatnonzero(pattern)
            ratios = remaining[nonzero] / pattern[nonzero]
            self.patterns[i], self.copies[i] = pattern, ratios.min()
            remaining = np.maximum(remaining - ratios.min() * pattern, 0)
            has_demand[nonzero[ratios.argmin()]] = False
        self.inverse = np.linalg.inv(self.patterns.T)
        self.prices = self.inverse.sum(axis=0)

    def enter(self, pattern: np.ndarray) -> None:
        nonzero = np.flatnonzero(pattern)
        direction = self.inverse[:, nonzero] @ pattern[nonzero]
        candidates = np.flatnonzero(direction > TOLERANCE)
        leaving = candidates[(self.copies[candidates] / direction[candidates]).argmin()]
        step = self.copies[leaving] / direction[leaving]
        pivot_row = self.inverse[leaving] / direction[leaving]
        self.prices += (1 - direction.sum()) * pivot_row
        self.copies = np.maximum(self.copies - step * direction, 0)
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.patterns[leaving], self.inverse[leaving], self.copies[leaving] = (
            pattern,
            pivot_row,
            step,
        )


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional counts that meet the demand with the fewest bins.

    Stops within ``MAX_GAP_BINS`` of a proven lower bound, or after ``MAX_PRICING_PASSES``. Every
    iteration is feasible, so stopping early only costs extra bins.
    """
    basis = _SimplexBasis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_PASSES):
        columns = find_best_patterns(sizes, basis.prices, capacity)
        column_values = columns @ basis.prices
        max_gain = column_values.max() - 1
        lower_bound = max(lower_bound, basis.prices @ demand / column_values.max())
        if max_gain < TOLERANCE or basis.copies.sum() <= lower_bound + MAX_GAP_BINS:
            break
        while column_values.max() - 1 > max_gain / 4:
            basis.enter(columns[column_values.argmax()])
            column_values = columns @ basis.prices
    return basis.patterns.astype(np.int64), basis.copies


def plan_bins(
    histogram: dict[int, int], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Return patterns (item counts by size) and integer bin counts covering the histogram exactly.

    The LP solution is rounded down, then up where enough items remain. Leftover items are packed
    greedily into additional bins, largest first.
    """
    if not histogram:
        return []
    sizes, remaining = np.array(sorted(histogram.items()), np.int64).T.copy()
    patterns, counts = solve_lp_relaxation(sizes, remaining, capacity)
    plan = []

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        nonzero = np.flatnonzero(pattern)
        n_bins = int(min(max_bins, (remaining[nonzero] // pattern[nonzero]).min()))
        if n_bins:
            remaining[nonzero] -= n_bins * pattern[nonzero]
            plan.append(({int(sizes[i]): int(pattern[i]) for i in nonzero}, n_bins))

    for pattern, count in zip(patterns, counts.astype(np.int64), strict=True):
        allocate_bins(pattern, count)
    for pattern in patterns[np.argsort(-(counts % 1), kind="stable")]:
        allocate_bins(pattern, 1)
    while remaining.any():
        allocate_bins(
            _build_greedy_pattern(sizes, remaining, capacity), remaining.max()
        )
    return plan
