"""Gibbs sampling steps for the Chinese restaurant representation of the Pitman-Yor process.

Predictions depend on a seating arrangement only through the table count of each dish, so only those counts are
sampled. With discount d, concentration theta and generalised Stirling numbers S, a restaurant with c customers at t
tables per dish, and T tables in total, has a probability proportional to

    theta (theta + d) ... (theta + (T-1) d) * prod(S(c, t) * parent(dish)^t).

The first factor is the expectation of (d x)^T over an auxiliary gamma variable x. Dishes are conditionally
independent given x, so a restaurant of any size can be resampled in parallel across tasks.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tillrank.llm.batches import run_bounds

# Above this customer count, a dish's table count is sampled from a saddle-point approximation.
MAX_EXACT_CUSTOMERS = 512

# The concentration has a uniform prior on this grid.
CONCENTRATIONS = np.geomspace(0.01, 1e6, 161)

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


@dataclass(frozen=True)
class Level:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    concentration: float

    def opening_rates(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the new-table rate d * x for restaurants with the given table counts."""
        return self.discount * rng.standard_gamma(
            self.concentration / self.discount + table_counts
        )

    def predict(
        self, dish_customers, dish_tables, total_customers, total_tables, parent_prob
    ):
        """Return the predictive probability of a dish, given its probability in the parent restaurant."""
        new_table_weight = self.concentration + self.discount * total_tables
        return (
            dish_customers
            - self.discount * dish_tables
            + new_table_weight * parent_prob
        ) / (self.concentration + total_customers)

    def concentration_likelihood(
        self, customer_counts: np.ndarray, table_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log likelihood of each value in :data:`CONCENTRATIONS` for these restaurants, up to a constant."""
        return _sum_log_rising_factorials(
            CONCENTRATIONS / self.discount, table_counts
        ) - _sum_log_rising_factorials(CONCENTRATIONS, customer_counts)

    def redrawn(self, log_likelihood: np.ndarray, rng: np.random.Generator) -> "Level":
        """Return a copy of this level with the concentration resampled from its posterior."""
        grid_index = np.argmax(log_likelihood + rng.gumbel(size=len(CONCENTRATIONS)))
        return Level(self.discount, float(CONCENTRATIONS[grid_index]))


def estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    """Estimate the discount from the numbers of dishes with exactly one and exactly two customers."""
    return min(max(1 - 2 * (n_doubletons + 1) / (n_singletons + 4), 0.1), 0.9)


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count t for each dish with c customers, with probability proportional to S(c, t) * rate^t."""
    table_counts = np.minimum(customer_counts, 1)
    repeated_dishes = np.flatnonzero(customer_counts > 1)
    sizes = np.minimum(
        customer_counts[repeated_dishes], MAX_EXACT_CUSTOMERS + 1
    ).astype(np.uint16)
    order = np.argsort(sizes, kind="stable")
    bounds = run_bounds(sizes[order])
    for start, stop in zip(bounds, bounds[1:]):
        dishes = repeated_dishes[order[start:stop]]
        size = int(sizes[order[start]])
        dish_rates = np.maximum(rates[dishes], 1e-100)
        if size > MAX_EXACT_CUSTOMERS:
            table_counts[dishes] = _sample_table_counts_approx(
                customer_counts[dishes], dish_rates, discount, rng
            )
            continue
        log_weights = (
            np.outer(np.arange(size), np.log(dish_rates))
            + _log_stirling(discount)[size, 1 : size + 1, None]
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        table_counts[dishes] = 1 + (
            cum_weights < rng.random(len(dishes)) * cum_weights[-1]
        ).sum(axis=0)
    return table_counts


@lru_cache(maxsize=2)
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - d * t) * S(c, t)."""
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1,) * 2, -np.inf)
    np.fill_diagonal(log_s, 0)
    for n_customers in range(1, MAX_EXACT_CUSTOMERS):
        table_counts = np.arange(1, n_customers + 1)
        existing_table_term = log_s[n_customers, table_counts] + np.log(
            n_customers - discount * table_counts
        )
        log_s[n_customers + 1, table_counts] = np.logaddexp(
            log_s[n_customers, table_counts - 1], existing_table_term
        )
    return log_s


def _sample_table_counts_approx(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
):
    """Sample table counts as 1 plus a binomial, with moments from the saddle point of the generating function."""
    low = np.full(len(rates), -50.0)
    high = np.full(len(rates), 50.0)
    for _ in range(48):
        mid = (low + high) / 2
        odds = np.exp(mid)
        at_first_table = (1 - discount) * odds
        at_other_tables = rates * odds / (1 + odds) ** discount
        exceeds_target = 1 + at_first_table + at_other_tables > customer_counts
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = rates / discount * -np.expm1(-discount * np.log1p(odds))
    customer_variance = at_first_table * (1 + odds) + at_other_tables * (
        1 + at_first_table
    )
    success_prob = at_other_tables**2 / (customer_variance * mean)
    n_trials = np.minimum(np.ceil(mean / success_prob), 2**52).astype(np.int64)
    return np.minimum(
        1 + rng.binomial(n_trials, np.minimum(mean / n_trials, 1)), customer_counts
    )


def _sum_log_rising_factorials(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each start, sum log(start (start + 1) ... (start + n - 1)) over all n in ``lengths``."""
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    return (
        _log_gamma(starts[:, None] + unique_lengths) - _log_gamma(starts)[:, None]
    ) @ counts
