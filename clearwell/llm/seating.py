"""Gibbs sampling for a Pitman-Yor Chinese restaurant process, vectorized over dishes.

Predictions depend on a seating arrangement only through the table count of each dish. A restaurant
with strength s, discount d and T tables has weight d^T Gamma(s/d + T), which is the integral of
(d g)^T against a gamma density. Given the auxiliary variable g, the dishes are independent: a dish
with c customers has t tables with probability proportional to S_d(c, t) (d g p)^t, where p is the
parent's probability of the dish and the generalized Stirling number S_d sums over arrangements.
One restaurant can therefore be resampled by many tasks in parallel, and the cost per dish is
bounded regardless of its frequency.
"""

from math import lgamma

import numpy as np

from clearwell.functions.arrays import find_run_starts

# Above this many customers, a dish's table count is sampled from an asymptotic approximation.
MAX_EXACT_CUSTOMERS = 512

# Candidate values of the strength parameter, with a uniform prior over the grid.
STRENGTH_GRID = np.geomspace(0.1, 10_000, 41)


def draw_table_rates(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the auxiliary rate d g of each restaurant, given its table count."""
    return discount * rng.standard_gamma(strength / discount + tables)


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, where ``rates`` is the weight d g p of an extra table."""
    tables = np.minimum(customers, 1)
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx_idx] = _draw_tables_approx(
        customers[approx_idx], rates[approx_idx], discount, rng
    )

    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    log_stirling = log_stirling_numbers(customers[exact_idx].max(initial=1), discount)
    for dishes in np.split(exact_idx, find_run_starts(customers[exact_idx]))[1:]:
        n_customers = customers[dishes[0]]
        candidates = np.arange(1, n_customers + 1)[:, None]
        log_weights = log_stirling[n_customers, candidates] + candidates * np.log(
            rates[dishes]
        )
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        tables[dishes] = 1 + (
            cum_weights < rng.random(len(dishes)) * cum_weights[-1]
        ).sum(axis=0)
    return tables


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return the log total weight of seating c customers at t tables, indexed by ``[c, t]``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n in range(1, max_customers):
        tables = np.arange(1, n + 1)
        log_join_weights = log_stirling[n, tables] + np.log(n - discount * tables)
        log_stirling[n + 1, tables] = np.logaddexp(
            log_join_weights, log_stirling[n, tables - 1]
        )
        log_stirling[n + 1, n + 1] = 0
    return log_stirling


def estimate_discount(n_singletons: float, n_doubletons: float) -> float:
    """Return the leave-one-out discount from the numbers of dishes with one and two customers."""
    return float(
        np.clip((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.1, 0.95)
    )


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the unnormalized log-likelihood over ``STRENGTH_GRID``, given restaurant totals."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        values, counts = np.unique(lengths, return_counts=True)
        log_gamma = np.vectorize(lgamma, otypes=[float])
        return (
            log_gamma(starts[:, None] + values) - log_gamma(starts)[:, None]
        ) @ counts

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)


def draw_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )


def _draw_tables_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts from a binomial matched to the saddle-point mean and variance.

    With m = rate / d, the tables other than the first customer's have the generating function
    (1 - z)^(d - 1) exp(m (1 - (1 - z)^d)). The saddle point is found by bisection on the log of the
    odds z / (1 - z).
    """
    low = np.full(len(customers), -60.0)
    high = np.log(customers / (1 - discount))
    for _ in range(50):
        middle = (low + high) / 2
        odds = np.exp(middle)
        other_customers = rates * odds * (1 + odds) ** -discount
        too_high = (1 - discount) * odds + other_customers > customers - 1
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    mean = -rates / discount * np.expm1(-discount * np.log1p(odds))
    customer_variance = (1 - discount) * odds * (
        1 + odds + other_customers
    ) + other_customers
    trials = np.clip(
        np.ceil((mean / other_customers) ** 2 * customer_variance), 1, customers - 1
    )
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
