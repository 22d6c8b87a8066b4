"""Bin packing on a histogram of lengths, using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fit into one sequence. The LP minimises the number of
sequences subject to every piece having a slot. Its size depends on the capacity and not on the
number of pieces, so it is solved in a single process for a corpus of any size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from itertools import chain

import numpy as np

Configuration = tuple[int, ...]

PRICING_ROUNDS = 80
STEPS_PER_ROUND = 50
PRICE_STEP = 0.005

# Initial per-piece pricing penalty, as a fraction of a sequence; it decays each round. Without it, the
# best configurations all consist of whichever short length is slightly overpriced, and few can be used.
PIECE_PENALTY = 1 / 64

# Fractions of each length's demand: the initial allocation for new configurations, and the pruning threshold.
FIRST_SHARE, LEAST_SHARE = 0.3, 1e-4


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the sequence count per configuration that holds exactly the pieces in ``histogram`` (length to count)."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    amounts = solve_relaxation(histogram, capacity) if histogram else {}
    candidate_plans = (
        _round_relaxation(amounts, histogram, capacity, scale)
        for scale in (1.0, 0.9, 0.5)
    )
    return dict(sorted(min(candidate_plans, key=Counter.total).items(), reverse=True))


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional sequence counts for the LP relaxation, using primal-dual multiplicative weights.

    Each length has a dual price, which is scaled up while it has too few slots and down while it has
    too many. Each configuration's amount is multiplied by its value at those prices, so those valued
    below one sequence decay to zero. Each round generates new columns by solving a knapsack problem.
    """
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], float)
    prices, pool = lengths / capacity, {}
    for decay in np.linspace(1, 0, PRICING_ROUNDS, endpoint=False):
        columns = list(
            dict.fromkeys(
                find_best_configurations(
                    prices - PIECE_PENALTY * decay, lengths, capacity
                )
            )
        )
        length_idx, column_idx = _get_slot_indices(columns)
        max_amounts = np.full(len(columns), np.inf)
        np.minimum.at(
            max_amounts, column_idx, (demand / np.bincount(length_idx))[length_idx]
        )
        for column, amount in zip(columns, max_amounts * FIRST_SHARE * decay**2):
            pool[column] = pool.get(column, 0.0) + amount

        amounts, (length_idx, column_idx) = np.array(
            list(pool.values())
        ), _get_slot_indices(pool)
        for _ in range(STEPS_PER_ROUND):
            demand_ratio = demand / np.bincount(length_idx, amounts[column_idx])
            amounts *= np.bincount(column_idx, (prices * demand_ratio)[length_idx])
            prices *= demand_ratio.clip(0.5, 2) ** PRICE_STEP
        shares = np.bincount(column_idx, amounts[column_idx] / demand[length_idx])
        pool = {
            column: amount
            for column, amount, share in zip(pool, amounts, shares)
            if share > LEAST_SHARE
        }
    return {
        tuple(lengths[list(column)].tolist()): float(amount)
        for column, amount in pool.items()
    }


def _get_slot_indices(
    columns: Collection[tuple[int, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length index and the configuration index of every slot in the given configurations."""
    column_idx = np.repeat(np.arange(len(columns)), [len(column) for column in columns])
    return np.fromiter(chain.from_iterable(columns), np.int64), column_idx


def find_best_configurations(
    prices: np.ndarray, lengths: np.ndarray, capacity: int
) -> list[tuple[int, ...]]:
    """Return the highest-value configuration containing each of the ascending ``lengths``, as descending indices.

    A single unbounded knapsack table gives the optimal packing for every remaining capacity.
    """
    best_value = np.zeros(capacity + 1)
    last_added = [None] * (capacity + 1)
    for free_space, n_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            candidate_values = (
                prices[:n_fitting] + best_value[free_space - lengths[:n_fitting]]
            )
            if candidate_values[best_idx := int(candidate_values.argmax())] > 0:
                best_value[free_space], last_added[free_space] = (
                    candidate_values[best_idx],
                    best_idx,
                )
    columns, sizes = [], lengths.tolist()
    for length_idx in range(len(sizes)):
        column, free_space = [], capacity
        while length_idx is not None:
            column.append(length_idx)
            free_space -= sizes[length_idx]
            length_idx = last_added[free_space]
        columns.append(tuple(sorted(column, reverse=True)))
    return columns


def _round_relaxation(
    amounts: dict[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    scale: float,
) -> Counter:
    """Round ``scale`` times each amount to a sequence count, capped by the pieces left, and pack the rest by best fit."""
    remaining, plan = Counter(histogram), Counter()
    for configuration, amount in sorted(amounts.items(), key=lambda entry: -entry[1]):
        if (target_count := round(scale * amount)) == 0:
            break
        slot_counts = Counter(configuration)
        plan[configuration] = min(
            target_count,
            *(remaining[length] // n_slots for length, n_slots in slot_counts.items()),
        )
        remaining.subtract(
            {
                length: n_slots * plan[configuration]
                for length, n_slots in slot_counts.items()
            }
        )
    return best_fit_decreasing(+remaining, capacity, +plan)


def best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    initial_plan: Mapping[Configuration, int],
) -> Counter:
    """Add pieces to the sequences of ``initial_plan`` or new ones, longest first, each where it leaves the least space.

    Identical sequences are filled in bulk, so the running time does not depend on the counts.
    """
    bins_by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(configuration: Configuration, count: int) -> None:
        free_space = capacity - sum(configuration)
        if count and not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        if count:
            bins_by_free_space[free_space].append((configuration, count))

    for entry in [*initial_plan.items(), ((), sum(histogram.values()))]:
        add_bins(*entry)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_spaces.remove(free_space)
            pieces_per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // pieces_per_bin)
            add_bins(configuration, count - n_filled)
            add_bins(
                tuple(sorted(configuration + (length,) * pieces_per_bin, reverse=True)),
                n_filled,
            )
            remaining -= n_filled * pieces_per_bin
    plan = Counter()
    for configuration, count in chain.from_iterable(bins_by_free_space.values()):
        plan[configuration] += count
    del plan[()]
    return plan
