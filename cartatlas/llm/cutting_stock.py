"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

A pattern is a multiset of lengths that fits in one sequence. The master linear program chooses how often to use each
pattern to pack all items into the fewest sequences. Its dual prices feed a knapsack pricing subproblem, which
generates improving patterns until none remain. Runtime depends on the number of distinct lengths rather than the
number of items, and memory is quadratic in the number of distinct lengths.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]
"""(length, count) pairs in descending order of length."""

_EPSILON = 1e-9
_SMALLEST_PIVOT = 1e-6
_PROPOSALS = 128


def _build_greedy_pattern(
    lengths: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a count for each of the ascending `lengths`, greedily taking the longest available item that fits."""
    pattern = np.zeros(len(lengths), np.int64)
    remaining_capacity = capacity
    while len(
        candidates := np.flatnonzero(
            (pattern < supply) & (lengths <= remaining_capacity)
        )
    ):
        longest = candidates[-1]
        pattern[longest] = min(supply[longest], remaining_capacity // lengths[longest])
        remaining_capacity -= pattern[longest] * lengths[longest]
    return pattern


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack, returning each capacity's optimal value and the length of one item in its solution.

    ``prices[n]`` is the non-negative value of an item of length `n`.
    """
    best_values = np.zeros(len(prices))
    chosen_lengths = np.zeros(len(prices), np.int64)
    for capacity in range(1, len(prices)):
        candidate_values = prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        chosen_lengths[capacity] = best_length = candidate_values.argmax() + 1
        best_values[capacity] = candidate_values[best_length - 1]
    return best_values, chosen_lengths


class _MasterProblem:
    """The master LP, solved by revised simplex. Row `i` of `patterns` is a basis pattern used ``uses[i]`` times."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        # Each greedy pattern exhausts the demand for one length, which makes the initial basis triangular.
        self.patterns = np.eye(len(lengths), dtype=np.int64)
        self.uses = np.zeros(len(lengths))
        remaining_demand = demand.astype(float)
        while remaining_demand.any():
            pattern = _build_greedy_pattern(
                lengths, np.where(remaining_demand > 0, capacity, 0), capacity
            )
            nonzero = np.flatnonzero(pattern)
            limiting_index = nonzero[
                (remaining_demand[nonzero] / pattern[nonzero]).argmin()
            ]
            self.patterns[limiting_index], self.uses[limiting_index] = (
                pattern,
                remaining_demand[limiting_index] / pattern[limiting_index],
            )
            remaining_demand -= self.uses[limiting_index] * pattern
            remaining_demand[remaining_demand < _EPSILON * demand] = 0
        self.inverse = np.linalg.inv(self.patterns.T)
        self.prices = self.inverse.sum(axis=0)

    def propose(self) -> tuple[float, list[np.ndarray]]:
        """Return the best pattern value at the current dual prices and the best pattern for each top-scoring length."""
        prices = np.zeros(self.capacity + 1)
        prices[self.lengths] = self.prices.clip(min=0)
        best_values, chosen_lengths = solve_knapsack(prices)

        def reconstruct_pattern(length: int) -> np.ndarray:
            counts = np.zeros(self.capacity + 1, np.int64)
            remaining_capacity = self.capacity
            while remaining_capacity:
                counts[length] += prices[length] > 0
                remaining_capacity -= length
                length = chosen_lengths[remaining_capacity]
            return counts[self.lengths]

        length_scores = self.prices + best_values[self.capacity - self.lengths]
        return best_values[-1], list(
            map(
                reconstruct_pattern,
                self.lengths[np.argsort(-length_scores, kind="stable")[:_PROPOSALS]],
            )
        )

    def enter(self, candidates: list[np.ndarray]) -> int:
        """Pivot each candidate that still has a negative reduced cost into the basis, and return the pivot count.

        Each pivot is a rank-one update of the basis inverse. The updates are accumulated and applied in one batch.
        """
        (columns, rows), num_pivots = (
            np.zeros((2, len(candidates), len(self.lengths))),
            0,
        )
        for pattern in candidates:
            nonzero = np.flatnonzero(pattern)
            gain = self.prices[nonzero] @ pattern[nonzero] - 1
            if gain <= _EPSILON:
                continue
            direction = (
                self.inverse[:, nonzero] @ pattern[nonzero]
                - rows[:num_pivots, nonzero] @ pattern[nonzero] @ columns[:num_pivots]
            )
            eligible_rows = np.flatnonzero(direction > _SMALLEST_PIVOT)
            leaving = eligible_rows[
                (
                    (self.uses[eligible_rows] + _EPSILON) / direction[eligible_rows]
                ).argmin()
            ]
            step = self.uses[leaving] / direction[leaving]
            self.uses = (self.uses - step * direction).clip(min=0)
            self.patterns[leaving], self.uses[leaving] = pattern, step
            rows[num_pivots] = (
                self.inverse[leaving]
                - columns[:num_pivots, leaving] @ rows[:num_pivots]
            ) / direction[leaving]
            columns[num_pivots] = direction
            columns[num_pivots, leaving] -= 1
            self.prices -= gain * rows[num_pivots]
            num_pivots += 1
        self.inverse -= columns[:num_pivots].T @ rows[:num_pivots]
        return num_pivots


def plan_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 1e-4,
    max_pricings: int = 120,
) -> dict[Pattern, int]:
    """Return the patterns and their sequence counts that pack exactly the items in a length histogram.

    Column generation stops when the LP is provably within `tolerance`, or one sequence, of its optimum, or after
    `max_pricings` pricing rounds. The LP solution is rounded down, and the few remaining items are packed greedily.
    Stopping early may add padding but never drops an item.
    """
    if not histogram:
        return {}
    lengths, demand = np.array(sorted(histogram.items()), np.int64).T
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"Pieces must hold from 1 to {capacity} tokens.")
    master = _MasterProblem(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    for _ in range(max_pricings):
        best_value, candidates = master.propose()
        num_sequences = master.uses.sum()
        lower_bound = max(lower_bound, num_sequences / best_value)
        if num_sequences - lower_bound <= max(
            1, tolerance * lower_bound
        ) or not master.enter(candidates):
            break

    plan, remaining_demand = Counter(), demand.copy()

    def add_to_plan(pattern: np.ndarray, max_count: float) -> None:
        nonzero = np.flatnonzero(pattern)[::-1]
        if count := int(
            min(max_count, (remaining_demand[nonzero] // pattern[nonzero]).min())
        ):
            plan[
                tuple(
                    zip(
                        lengths[nonzero].tolist(),
                        pattern[nonzero].tolist(),
                        strict=True,
                    )
                )
            ] += count
            remaining_demand[nonzero] -= count * pattern[nonzero]

    for pattern, fractional_count in zip(master.patterns, master.uses, strict=True):
        add_to_plan(pattern, fractional_count + _SMALLEST_PIVOT)
    while remaining_demand.any():
        add_to_plan(_build_greedy_pattern(lengths, remaining_demand, capacity), np.inf)
    return dict(plan)
