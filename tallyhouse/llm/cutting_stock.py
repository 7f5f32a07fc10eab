"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each size are packed into one sequence. The linear program
chooses how often to use each pattern so that all pieces fit in the fewest sequences. Patterns are
not enumerated up front: a knapsack over the program's dual prices finds improving ones.
Runtime depends on the number of sizes and on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Stop within this relative gap of a proven lower bound; closing it would take most of the pivots.
OPTIMALITY_GAP = 5e-4
MAX_PRICING_ROUNDS = 2000
# Just above 1, to break ties between equally full patterns in favour of larger pieces.
TEMPERING = 1.001
ROUNDING_PASSES = 4
TOLERANCE = 1e-7

Pattern = np.ndarray


def solve(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[Pattern, int]]:
    """Return patterns and integer counts that exactly meet ``demand`` for ascending ``sizes``.

    LP counts are rounded down, then up by largest fractional part while enough pieces remain.
    The residual demand is re-solved a few times, and the rest is packed greedily, largest first.
    """
    remaining, solution = demand.astype(np.int64), []
    for _ in range(ROUNDING_PASSES):
        unmet_indices = np.flatnonzero(remaining)
        if not len(unmet_indices):
            break
        basis, counts = solve_lp_relaxation(
            sizes[unmet_indices], remaining[unmet_indices], capacity
        )
        patterns = np.zeros((len(unmet_indices), len(sizes)), np.int64)
        patterns[:, unmet_indices] = basis
        fractions, integer_parts = np.modf(counts + TOLERANCE)
        rounded_up = [
            (row, 1) for row in np.argsort(-fractions) if fractions[row] > 0.01
        ]
        for row, max_count in [*enumerate(integer_parts), *rounded_up]:
            solution += _apply_pattern(patterns[row], remaining, int(max_count))
    while remaining.any():
        solution += _apply_pattern(
            _build_greedy_pattern(sizes, remaining, capacity),
            remaining,
            int(remaining.max()),
        )
    return solution


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one basic pattern per size and its fractional count, by the revised simplex method."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    counts = basis_inverse @ (demand + np.linspace(1e-6, 2e-6, len(sizes)))
    lower_bound = sizes @ demand / capacity
    candidates = basis[:0]
    for _ in range(MAX_PRICING_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        # The highest-value patterns all rely on the most overpriced size, so one pivot removes
        # all their gains. Capping prices at a piece's share of the capacity diversifies them.
        capped_prices = np.minimum(dual_prices, (sizes / capacity) ** TEMPERING)
        new_patterns = [
            price_patterns(sizes, prices, capacity)
            for prices in (dual_prices, capped_prices)
        ]
        candidates = np.vstack(
            [*new_patterns, candidates[: len(new_patterns) * len(sizes)]], dtype=float
        )
        lower_bound = max(
            lower_bound, dual_prices @ demand / (candidates @ dual_prices).max()
        )
        if counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in candidates:
            gains = candidates @ dual_prices - 1
            entering = np.argmax(gains)
            if gains[entering] <= TOLERANCE:
                break
            size_indices = np.flatnonzero(candidates[entering])
            direction = (
                basis_inverse[:, size_indices] @ candidates[entering, size_indices]
            )
            eligible_rows = np.flatnonzero(direction > TOLERANCE)
            leaving = eligible_rows[
                np.argmin(counts[eligible_rows] / direction[eligible_rows])
            ]
            step = counts[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > TOLERANCE**2)
            basis_inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
            counts = np.maximum(counts - step * direction, 0)
            basis[leaving], basis_inverse[leaving], counts[leaving] = (
                candidates[entering],
                pivot_row,
                step,
            )
            dual_prices -= gains[entering] * pivot_row
    return basis, counts


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    best_values = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for piece, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        while size <= capacity and price > best_values[size] + TOLERANCE**2:
            candidate_values = best_values[:-size] + price
            improves = candidate_values > best_values[size:] + TOLERANCE**2
            np.copyto(best_values[size:], candidate_values, where=improves)
            np.copyto(last_piece[size:], piece, where=improves)
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_capacity = capacity - sizes
    while len(rows := np.flatnonzero(last_piece[free_capacity] >= 0)):
        pieces = last_piece[free_capacity[rows]]
        patterns[rows, pieces] += 1
        free_capacity[rows] -= sizes[pieces]
    return patterns


def _apply_pattern(
    pattern: Pattern, remaining: np.ndarray, max_count: int
) -> Iterator[tuple[Pattern, int]]:
    """Apply a pattern up to ``max_count`` times as demand allows, reducing ``remaining`` in place."""
    size_indices = np.flatnonzero(pattern)
    count = min(
        max_count, int((remaining[size_indices] // pattern[size_indices]).min())
    )
    if count:
        remaining -= count * pattern
        yield pattern, count


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> Pattern:
    pattern = np.zeros(len(sizes), np.int64)
    for piece in np.flatnonzero(remaining)[::-1]:
        pattern[piece] = min(remaining[piece], capacity // sizes[piece])
        capacity -= pattern[piece] * sizes[piece]
    return pattern
