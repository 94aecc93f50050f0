"""Plan which piece lengths share a sequence, using the configuration LP for bin packing.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program chooses how
often to use each configuration so that all pieces are packed into the fewest sequences. Its size
depends only on the capacity, not on the number of pieces.

It is solved by multiplicative weights. Each length has a dual price, which rises while its demand
exceeds the available slots and falls while there is a surplus. A configuration's usage grows while
the total price of its pieces exceeds the cost of a sequence. New configurations come from solving a
knapsack at the current prices (column generation). The fractional solution is then rounded, and the
few remaining pieces are packed with best-fit decreasing.
"""

from collections import Counter
from itertools import chain

import numpy as np

from clearwell.functions.arrays import find_run_starts

Configuration = tuple[int, ...]

PRICING_ROUNDS = 30
UPDATES_PER_ROUND = 50

# Step sizes for the usage and price updates. Prices must change much more slowly than usage, or
# the two oscillate.
_USE_RATE, _PRICE_RATE = 20, 0.0025
# The knapsack's per-piece penalty and the scale of its random noise, in units of sequences.
_PIECE_CHARGE, _JITTER = 0.02, 0.002
_ROUND_UP_THRESHOLD = 0.3


def plan_sequences(demand: np.ndarray, capacity: int) -> Counter[Configuration]:
    """Return the sequence count per configuration that packs exactly ``demand[length]`` pieces."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[1 : len(demand)] = demand[1:]
    plan = Counter()
    if remaining.any():
        _round_relaxation(plan, solve_relaxation(remaining, capacity), remaining)
        _pack_best_fit_decreasing(plan, remaining, capacity)
    return +plan


def solve_relaxation(demand: np.ndarray, capacity: int) -> dict[Configuration, float]:
    """Return near-optimal fractional configuration counts that approximately meet ``demand``."""
    rng = np.random.default_rng(0)
    size_ratio = np.arange(capacity + 1) / capacity
    prices = size_ratio * (demand > 0)
    usage: dict[Configuration, float] = {}
    for round_idx in range(PRICING_ROUNDS):
        candidates = _solve_pricing_problem(prices, demand, rng)
        n_existing = len(usage)
        usage |= {config: 0.0 for config in candidates if config not in usage}
        amounts = np.array(list(usage.values()))
        lengths = np.fromiter(chain.from_iterable(usage), np.int64)
        config_idx = np.repeat(np.arange(len(usage)), list(map(len, usage)))
        starts = find_run_starts(config_idx)
        # Initialize each new configuration from an equal share of its scarcest length's demand.
        new_slots = np.bincount(
            lengths[config_idx >= n_existing], minlength=capacity + 1
        )
        fair_share = np.minimum.reduceat(
            (demand / np.maximum(new_slots, 1))[lengths], starts
        )
        amounts[n_existing:] = fair_share[n_existing:] / (1 + round_idx)

        for _ in range(UPDATES_PER_ROUND):
            supply = np.bincount(lengths, amounts[config_idx], capacity + 1)
            shortfall = np.log((demand + 1e-9) / (supply + 1e-9))
            prices *= np.exp(_PRICE_RATE * np.clip(shortfall, -2, 2))
            values = np.add.reduceat(
                (_USE_RATE * prices + size_ratio * shortfall)[lengths], starts
            )
            amounts *= np.exp(np.minimum(values - _USE_RATE, 1))
        usage = {
            config: amount
            for config, amount in zip(usage, amounts.tolist())
            if amount > 1e-4
        }
    return usage


def _solve_pricing_problem(
    prices: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> list[Configuration]:
    """For each length in demand, return a configuration of near-maximum value that contains it.

    A single unbounded knapsack, solved for every capacity, covers all lengths. Near ties are broken
    randomly in favor of fewer pieces and common lengths; otherwise every configuration would depend
    on the same rare length.
    """
    capacity = len(prices) - 1
    log_freq = np.log(np.maximum(demand, 1) / demand.sum())
    best_value = np.zeros(capacity + 1)
    configs: list[Configuration] = [()]
    for size in range(1, capacity + 1):
        candidates = best_value[:size] + prices[size:0:-1]
        rest = int(
            np.argmax(
                candidates + _JITTER * (log_freq[size:0:-1] + rng.gumbel(size=size))
            )
        )
        best_value[size] = candidates[rest] - _PIECE_CHARGE
        configs.append(configs[rest] + ((size - rest,) if demand[size - rest] else ()))
    lengths = np.flatnonzero(demand).tolist()
    return [
        tuple(sorted((length, *configs[capacity - length]), reverse=True))
        for length in lengths
    ]


def _round_relaxation(
    plan: Counter, usage: dict[Configuration, float], remaining: np.ndarray
) -> None:
    """Round usage down, then round up the largest fractional parts while pieces remain."""
    floors = [
        (config, int(usage[config]))
        for config in sorted(usage, reverse=True)
        if usage[config] >= 1
    ]
    by_fraction = sorted(usage, key=lambda config: -(usage[config] % 1))
    round_ups = [
        (config, 1)
        for config in by_fraction
        if usage[config] % 1 >= _ROUND_UP_THRESHOLD
    ]
    for configuration, requested in floors + round_ups:
        required = Counter(configuration)
        n_sequences = int(
            min(
                requested,
                *(remaining[length] // copies for length, copies in required.items()),
            )
        )
        plan[configuration] += n_sequences
        for length, copies in required.items():
            remaining[length] -= n_sequences * copies


def _pack_best_fit_decreasing(
    plan: Counter, remaining: np.ndarray, capacity: int
) -> None:
    """Pack the remaining pieces with best-fit decreasing, updating identical sequences in bulk."""
    by_free_space = [Counter() for _ in range(capacity + 1)]
    for configuration, n_sequences in (+plan).items():
        by_free_space[capacity - sum(configuration)][configuration] = n_sequences
    by_free_space[capacity][()] = int(remaining.sum())
    for length in np.flatnonzero(remaining)[::-1].tolist():
        while n_pieces := int(remaining[length]):
            space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            configuration, available = by_free_space[space].popitem()
            copies = min(space // length, n_pieces)
            n_sequences = min(available, n_pieces // copies)
            if n_sequences < available:
                by_free_space[space][configuration] = available - n_sequences
            extended = tuple(sorted(configuration + (length,) * copies, reverse=True))
            by_free_space[space - copies * length][extended] += n_sequences
            remaining[length] -= n_sequences * copies
    plan.clear()
    for sequences in by_free_space[:capacity]:
        plan.update(sequences)
