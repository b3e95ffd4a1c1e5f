"""Bin packing of a length histogram by column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each size go in one bin. The linear program minimises the number of
bins whose patterns sum to the histogram. There are too many patterns to enumerate, so each simplex step
solves a knapsack problem to find the best one at the current dual prices. The cost depends on the number
of distinct sizes, not on the number of items.
"""

from collections import Counter

import numpy as np

# The item sizes in one bin, in descending order.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-9
_MAX_STEPS_PER_SIZE = 50


def build_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_classes` sizes and counts, rounding ascending `lengths` up where padding is least."""
    sizes, counts = lengths.copy(), counts.copy()
    while len(sizes) > max_classes:
        merge_idx = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_idx + 1] += counts[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        counts = np.delete(counts, merge_idx)
    return sizes, counts


def plan_bins(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 1e-3
) -> Counter[Pattern]:
    """Return the bin count per pattern that packs exactly `counts` items of the ascending `sizes`.

    The LP solution is rounded down, and the few remaining items are packed first-fit decreasing.
    """
    patterns, bin_counts = solve_lp_relaxation(sizes, counts, capacity, gap)
    plan, remaining = Counter(), counts.astype(np.int64)
    for pattern, bin_count in zip(patterns, bin_counts):
        used = pattern > 0
        if (
            n_bins := min(
                int(bin_count + _TOLERANCE),
                int((remaining[used] // pattern[used]).min()),
            )
        ) > 0:
            plan[tuple(np.repeat(sizes, pattern)[::-1].tolist())] += n_bins
            remaining -= n_bins * pattern
    bins = [[] for _ in range(remaining.sum())]
    free_space = np.full(remaining.sum(), capacity)
    for size in np.repeat(sizes, remaining)[::-1].tolist():
        bin_idx = np.argmax(free_space >= size)
        bins[bin_idx].append(size)
        free_space[bin_idx] -= size
    plan.update(tuple(items) for items in bins if items)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one pattern per size, as item counts, and fractional bin counts within `gap` of the optimum."""
    patterns = np.diag(np.minimum(capacity // sizes, counts))
    basis_inverse = np.diag(1 / patterns.diagonal())
    bin_counts = basis_inverse @ counts
    lower_bound = counts @ (sizes / capacity)
    for _ in range(_MAX_STEPS_PER_SIZE * len(sizes)):
        prices = basis_inverse.sum(axis=0)
        pattern = find_best_pattern(sizes, prices, capacity)
        # This pattern has the highest dual value, which gives a lower bound on the optimum (Farley, 1990).
        lower_bound = max(lower_bound, bin_counts.sum() / max(prices @ pattern, 1))
        if bin_counts.sum() <= lower_bound * (1 + gap + _TOLERANCE):
            break
        direction = basis_inverse @ pattern
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = bin_counts[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts = (bin_counts - step * direction).clip(0)
        patterns[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            pattern,
            pivot_row,
            step,
        )
    return patterns, bin_counts


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack: return the counts of the ascending `sizes` that maximise a bin's price."""
    best_values = np.zeros(capacity + 1)
    candidates = []
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        # Skip dominated items: smaller ones give at least the same value in the same space.
        if price <= best_values[size] + _TOLERANCE:
            continue
        candidates.append(index)
        while size <= capacity:
            np.maximum(
                best_values[size:], best_values[:-size] + price, out=best_values[size:]
            )
            size, price = 2 * size, 2 * price
    pattern = np.zeros(len(sizes), np.int64)
    candidates = np.array(candidates, int)
    while len(candidates := candidates[sizes[candidates] <= capacity]):
        best_idx = candidates[
            np.argmax(best_values[capacity - sizes[candidates]] + prices[candidates])
        ]
        pattern[best_idx] += 1
        capacity -= sizes[best_idx]
    return pattern
