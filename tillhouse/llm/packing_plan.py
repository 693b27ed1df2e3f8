"""Plan the bin packing of pieces into sequences using only the length histogram.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program minimises the
number of sequences, allowing fractional configurations, that cover the demand for every length. Its size depends on
the capacity, not the corpus. It is solved with multiplicative weights: each length has a price, a knapsack solver finds
the highest-value configurations, and a length's price falls as its demand is covered (Young, "Sequential and parallel
algorithms for mixed packing and covering", 2001).

Throughout, ``demand[length]`` is the number of pieces of that length, and the capacity is ``len(demand) - 1``.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Step size of the weight updates, and the relative tolerance for accepting configurations below the best value.
_STEP_SIZE = 0.02
# Long pieces are harder to pack, so they start with a slightly higher price per token.
_INITIAL_PRICE_EXPONENT = 1.05


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, with exactly one slot for every piece.

    The fractional solution is rounded down. It has at most one configuration per length, so few pieces remain.
    These are packed using best-fit decreasing.
    """
    groups, remaining = [], demand.tolist()
    for lengths, amount in solve_relaxation(demand).items():
        if count := int(amount + 1e-6):
            groups.append((len(demand) - 1 - sum(lengths), lengths, count))
            for length in lengths:
                remaining[length] -= count
    groups.sort()
    for length in range(len(demand) - 1, 0, -1):
        while remaining[length]:
            best_fit = bisect_left(groups, (length,))
            free_space, lengths, count = (
                groups.pop(best_fit)
                if best_fit < len(groups)
                else (len(demand) - 1, (), 1)
            )
            copies = min(free_space // length, remaining[length])
            num_filled = min(count, remaining[length] // copies)
            remaining[length] -= num_filled * copies
            insort(
                groups,
                (
                    free_space - copies * length,
                    lengths + (length,) * copies,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, lengths, count - num_filled))
    plan = Counter()
    for _, lengths, count in groups:
        plan[lengths] += count
    return plan


def solve_relaxation(
    demand: np.ndarray, gap: float = 1e-4, max_sweeps: int = 8
) -> Counter[Configuration]:
    """Approximately solve the LP relaxation and return a fractional cover of the demand.

    Any prices give a lower bound: the total price of all pieces divided by the highest configuration price. While the
    relative gap to that bound exceeds ``gap``, prices are scaled up for lengths assigned to low-value configurations
    and the cover is rebuilt, for at most ``max_sweeps`` iterations.
    """
    prices = np.where(
        demand > 0, np.arange(len(demand)) ** _INITIAL_PRICE_EXPONENT, 0.0
    )
    covers = []
    lower_bound = demand @ np.linspace(0, 1, len(demand))
    while demand.any() and len(covers) < max_sweeps:
        lower_bound = max(lower_bound, prices @ demand / solve_knapsack(prices)[0][-1])
        covers.append(_build_fractional_cover(demand, prices))
        if min(map(Counter.total, covers)) <= np.ceil(lower_bound) * (1 + gap):
            break
        weighted_usage = np.zeros(len(demand))
        for lengths, amount in covers[-1].items():
            np.add.at(
                weighted_usage, list(lengths), amount / prices[list(lengths)].sum()
            )
        prices = prices * np.sqrt(weighted_usage / np.maximum(demand, 1))
    return min(covers, key=Counter.total, default=Counter())


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning each capacity's best total price and one chosen length (0 if none)."""
    capacity = len(prices) - 1
    item_values = np.where(prices > 0, prices, -np.inf)
    item_values[0] = 0
    best_reversed = np.zeros(capacity + 1)
    choice = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        totals = item_values[: size + 1] + best_reversed[capacity - size :]
        choice[size] = int(totals.argmax())
        best_reversed[capacity - size] = totals[choice[size]]
    return best_reversed[::-1], choice


def _build_fractional_cover(
    demand: np.ndarray, initial_prices: np.ndarray
) -> Counter[Configuration]:
    """Add each high-value configuration until one of its lengths is covered, repricing until all demand is met."""
    uncovered = demand.astype(float).tolist()
    cover = Counter()
    while any(uncovered):
        uncovered_fraction = uncovered / np.maximum(demand, 1)
        prices = np.where(
            uncovered_fraction > 0,
            initial_prices * np.exp(_STEP_SIZE * (uncovered_fraction - 1)),
            0,
        )
        best_values, choice = solve_knapsack(prices)
        # A single knapsack table gives the value of the best configuration containing each length.
        best_by_length = np.where(prices > 0, prices + best_values[::-1], 0)
        for length in np.flatnonzero(
            best_by_length >= (1 - _STEP_SIZE) * best_by_length.max()
        )[::-1].tolist():
            lengths = [length]
            free_space = len(demand) - 1 - length
            while choice[free_space] and uncovered[lengths[-1]]:
                lengths.append(choice[free_space])
                free_space -= choice[free_space]
            if uncovered[lengths[-1]]:
                length_counts = Counter(lengths)
                amount = min(
                    uncovered[size] / count for size, count in length_counts.items()
                )
                cover[tuple(sorted(lengths, reverse=True))] += amount
                for size, count in length_counts.items():
                    uncovered[size] = count * (uncovered[size] / count - amount)
    return cover
