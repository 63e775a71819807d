"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), applied to a length histogram.

Sequences with the same layout are processed as one run, so neither time nor memory depends on the
number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver stops once it is within this relative optimality gap, or after this many pivots.
TOLERANCE = 1e-3
MAX_PIVOTS = 500


class Placement(NamedTuple):
    """An assignment of a rank range of equal-length pieces to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    room: int
    first: int
    sequences: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_groups: int, small_threshold: int
) -> list[Placement]:
    """Assign ``histogram[length]`` pieces of each length to sequences no longer than ``capacity``.

    1. Split the lengths above ``small_threshold`` into at most ``max_groups`` groups with similar piece
       counts, and round each up to its group's maximum. Pieces that fill a sequence are not grouped.
    2. Solve a linear program for how often to use each configuration of the rounded sizes.
    3. Replace the rounded pieces with the actual ones, which frees some capacity.
    4. Pack the remaining pieces using best-fit decreasing.
    """
    large_lengths = sorted(
        length for length in histogram if small_threshold < length < capacity
    )
    length_groups = linear_groups(
        large_lengths, [histogram[length] for length in large_lengths], max_groups
    )
    sizes = np.array([group[-1] for group in length_groups], np.int64)
    demand = np.array(
        [sum(histogram[length] for length in group) for group in length_groups],
        np.int64,
    )
    state = _PackingState(histogram, capacity)
    for configuration, num_sequences in choose_configurations(sizes, demand, capacity):
        state.substitute(
            [length_groups[group] for group in configuration], num_sequences
        )
    for length in sorted(histogram, reverse=True):
        state.best_fit(length)
    return state.placements


def linear_groups(
    lengths: list[int], counts: list[int], max_groups: int
) -> list[list[int]]:
    """Partition ascending lengths into groups with roughly equal piece counts, never splitting a length."""
    length_groups: dict[int, list[int]] = {}
    total, cumulative_count = sum(counts), 0
    for length, count in zip(lengths, counts):
        length_groups.setdefault(cumulative_count * max_groups // total, []).append(
            length
        )
        cumulative_count += count
    return list(length_groups.values())


def choose_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations (lists of indexes into ``sizes``) with sequence counts that meet the demand exactly."""
    if not len(sizes):
        return []
    basis, solution = _solve_relaxation(sizes, demand, capacity)
    rounded_plan, remaining = [], demand.copy()
    for column, fractional_count in zip(basis.T.astype(np.int64), solution):
        if (
            count := min(
                int(fractional_count + 1e-6),
                int((remaining[column > 0] // column[column > 0]).min()),
            )
        ) > 0:
            rounded_plan.append((column, count))
            remaining -= count * column
    rounded_plan += _pack_greedily(sizes, remaining, capacity)
    # Rounding can cost one sequence per size, so greedy packing may do better when each size has few pieces.
    best_plan = min(
        rounded_plan,
        list(_pack_greedily(sizes, demand, capacity)),
        key=lambda plan: sum(n for _, n in plan),
    )
    return [
        (np.repeat(np.arange(len(sizes)), column)[::-1].tolist(), count)
        for column, count in best_plan
    ]


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the fractional sequence count using simplex with column generation (Gilmore and Gomory, 1961)."""
    num_sizes = len(sizes)
    basis = np.zeros((num_sizes, num_sizes))
    solution = np.zeros(num_sizes)
    # Each greedy configuration exhausts one size, so together they form a feasible triangular basis.
    remaining = demand.astype(float)
    is_active = np.ones(num_sizes, bool)
    for step in range(num_sizes):
        column = _find_fullest_configuration(
            sizes,
            np.where(is_active, np.maximum(remaining, 1), 0).astype(np.int64),
            capacity,
        )
        exhausted_index, solution[step] = _min_ratio_test(remaining, column)
        basis[:, step], is_active[exhausted_index] = column, False
        remaining = np.maximum(remaining - solution[step] * column, 0)

    lower_bound = float(sizes @ demand) / capacity
    basis_inverse = None
    for _ in range(MAX_PIVOTS):
        if solution.sum() <= lower_bound * (1 + TOLERANCE) + 1:
            break
        basis_inverse = np.linalg.inv(basis) if basis_inverse is None else basis_inverse
        column, column_value = _solve_pricing_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        direction = basis_inverse[:, column > 0] @ column[column > 0]
        if column_value <= 1 + 1e-9 or direction.max() <= 1e-9:
            break
        lower_bound = max(lower_bound, solution.sum() / column_value)
        leaving_index, step_size = _min_ratio_test(solution, direction)
        solution = np.maximum(solution - step_size * direction, 0)
        pivot_row = basis_inverse[leaving_index] / direction[leaving_index]
        affected_rows = np.flatnonzero(direction)
        basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        (
            basis_inverse[leaving_index],
            basis[:, leaving_index],
            solution[leaving_index],
        ) = (pivot_row, column, step_size)
    return basis, solution


def _min_ratio_test(values: np.ndarray, direction: np.ndarray) -> tuple[int, float]:
    """Return the index and value of the smallest ratio ``values / direction`` where ``direction`` is positive."""
    positive_indexes = np.flatnonzero(direction > 1e-9)
    min_index = positive_indexes[
        np.argmin(values[positive_indexes] / direction[positive_indexes])
    ]
    return min_index, values[min_index] / direction[min_index]


def _pack_greedily(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    while demand.any():
        column = _find_fullest_configuration(sizes, demand, capacity)
        count = int((demand[column > 0] // column[column > 0]).min())
        demand = demand - count * column
        yield column, count


def _find_fullest_configuration(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest configuration that includes the largest available size, preferring larger sizes on ties."""
    column = np.zeros(len(sizes), np.int64)
    available = np.flatnonzero(demand)[::-1]
    column[available[0]] = 1
    remaining_capacity = capacity - int(sizes[available[0]])
    candidates = np.repeat(
        available, np.minimum(demand - column, remaining_capacity // sizes)[available]
    )
    # Bit n of subset_sums[i] is set if a subset of the first i candidates sums to n.
    subset_sums = [1]
    capacity_mask = (2 << remaining_capacity) - 1
    for size in sizes[candidates].tolist():
        subset_sums.append((subset_sums[-1] | subset_sums[-1] << size) & capacity_mask)
        if subset_sums[-1] >> remaining_capacity:
            break
    total = subset_sums[-1].bit_length() - 1
    for i in range(len(subset_sums) - 2, -1, -1):
        if not subset_sums[i] >> total & 1:
            column[candidates[i]] += 1
            total -= int(sizes[candidates[i]])
    return column


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem, returning the highest-priced configuration and its total price."""
    best_value = np.zeros(capacity + 1)
    last_group = np.full(capacity + 1, -1)
    is_undominated = prices > np.maximum.accumulate(np.concatenate(([0], prices[:-1])))
    for group in np.flatnonzero(is_undominated):
        size = sizes[group]
        for start in range(size, capacity + 1, size):
            block = slice(start, min(start + size, capacity + 1))
            candidate_value = (
                best_value[block.start - size : block.stop - size] + prices[group]
            )
            last_group[block][candidate_value > best_value[block]] = group
            np.maximum(best_value[block], candidate_value, out=best_value[block])
    column = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while last_group[remaining_capacity] >= 0:
        column[last_group[remaining_capacity]] += 1
        remaining_capacity -= sizes[last_group[remaining_capacity]]
    return column, best_value[capacity]


class _PackingState:
    """Tracks the open sequences, as runs sorted by remaining capacity, and the pieces not yet placed."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def substitute(self, slots: list[list[int]], num_sequences: int) -> None:
        """Open ``num_sequences`` sequences, filling each slot (a group's lengths) with its longest remaining piece."""
        while num_sequences:
            length_counts: Counter[int] = Counter()
            for lengths in slots:
                length_counts[
                    next(
                        length
                        for length in reversed(lengths)
                        if self._left[length] > length_counts[length]
                    )
                ] += 1
            run = self._open(
                min(
                    num_sequences,
                    *(
                        self._left[length] // count
                        for length, count in length_counts.items()
                    ),
                )
            )
            for length, count in length_counts.items():
                run = self._put(run, length, count)
            insort(self._runs, run)
            num_sequences -= run.sequences

    def best_fit(self, length: int) -> None:
        while remaining := self._left[length]:
            index = bisect_left(self._runs, (length,))
            run = (
                self._runs.pop(index)
                if index < len(self._runs)
                else self._open(max(1, remaining // (self._capacity // length)))
            )
            per_sequence = min(run.room // length, remaining)
            num_filled = min(run.sequences, remaining // per_sequence)
            if num_filled < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.room, run.first + num_filled, run.sequences - num_filled
                    ),
                )
            insort(
                self._runs,
                self._put(run._replace(sequences=num_filled), length, per_sequence),
            )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        count = per_sequence * run.sequences
        self.placements.append(
            Placement(
                length,
                rank,
                rank + count,
                run.first,
                per_sequence,
                self._capacity - run.room,
            )
        )
        self._left[length] -= count
        return run._replace(room=run.room - per_sequence * length)
