"""Conditional sampling steps for a Chinese restaurant process Gibbs sampler.

Random numbers are derived by hashing each record's key, so samples are independent of
partitioning and deterministic across task retries.
"""

from __future__ import annotations

import numpy as np

from newsloom.llm.words import hash_combine

MAX_EXACT_CUSTOMERS = 1024

_CELLS_PER_BATCH = 1 << 20
_BISECTION_STEPS = 50


class TableSampler:
    """Samples the table count of each (restaurant, dish) pair given its customer count.

    Given the new-table weight, the probability of ``t`` tables for ``c`` customers is
    proportional to ``S(c, t) * weight ** t``. The generalised Stirling number ``S`` sums over
    all seating arrangements with ``t`` tables, so one draw resamples all customers jointly. ``S`` is
    tabulated up to ``MAX_EXACT_CUSTOMERS``; larger counts use a normal approximation.
    """

    def __init__(self, discount: float):
        self.discount = discount
        self._log_stirling = np.zeros((1, 1))

    def draw(
        self, customers: np.ndarray, weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        tables = np.ones(len(customers), np.int64)
        use_approx = customers > MAX_EXACT_CUSTOMERS
        if use_approx.any():
            mean, variance = self.moments(customers[use_approx], weights[use_approx])
            samples = np.rint(mean + np.sqrt(variance) * _normal(keys[use_approx]))
            tables[use_approx] = samples.clip(1, customers[use_approx])
        # Bucket by customer count so that dishes of similar size share one probability matrix.
        buckets = np.where(use_approx, 0, np.ceil(np.log2(customers))).astype(int)
        for bucket in np.unique(buckets[buckets > 0]):
            indices = np.flatnonzero(buckets == bucket)
            for batch in np.array_split(
                indices, 1 + (len(indices) << bucket) // _CELLS_PER_BATCH
            ):
                cumulative = self.odds(customers[batch], weights[batch]).cumsum(axis=0)
                tables[batch] = 1 + (
                    cumulative < _uniform(keys[batch]) * cumulative[-1]
                ).sum(axis=0)
        return tables

    def odds(self, customers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the unnormalised probabilities of 1, 2, ... tables, with one column per dish."""
        max_customers = int(customers.max())
        log_probs = self._stirling_up_to(max_customers)[1 : max_customers + 1].take(
            customers, axis=1
        )
        log_probs += np.outer(np.arange(max_customers), np.log(weights))
        return np.exp(log_probs - log_probs.max(axis=0))

    def moments(
        self, customers: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the mean and variance of the table count for large customer counts.

        Uses the saddle point ``z`` of ``exp(weight * (1 - (1 - z) ** d) / d)``, the generating
        function of the seating arrangements, found by bisection on the log-odds of ``z``.
        """
        discount = self.discount
        n_others = customers - 1.0
        low = np.full(len(n_others), -500.0)
        high = np.full(len(n_others), 500.0)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            too_low = np.log(weights) + mid - discount * np.logaddexp(0, mid) < np.log(
                n_others
            )
            low = np.where(too_low, mid, low)
            high = np.where(too_low, high, mid)
        mean = -weights / discount * np.expm1(-discount * np.logaddexp(0, low))
        variance = mean - n_others / (1 + (1 - discount) * np.exp(low))
        return 1 + mean, variance.clip(0)

    def _stirling_up_to(self, max_customers: int) -> np.ndarray:
        """Return cached ``log S(c, t)`` at ``[t, c]``. Each recurrence step opens or joins a table."""
        if max_customers >= len(self._log_stirling):
            log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
            np.fill_diagonal(log_stirling, 0)
            for n in range(1, max_customers):
                log_join_weights = np.log(n - self.discount * np.arange(1, n + 1))
                prev_row = log_stirling[n, : n + 1]
                log_stirling[n + 1, 1 : n + 1] = np.logaddexp(
                    prev_row[:-1], log_join_weights + prev_row[1:]
                )
            self._log_stirling = np.ascontiguousarray(log_stirling.T)
        return self._log_stirling


def draw_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates by Marsaglia and Tsang's rejection method. Shapes must be at least 1."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    while len(pending):
        base = shapes[pending] - 1 / 3
        normal = _normal(keys)
        cube = ((1 + normal / np.sqrt(9 * base)) ** 3).clip(np.finfo(float).tiny)
        samples[pending] = base * cube
        rejected = np.log(_uniform(keys)) >= normal**2 / 2 + base * (
            1 - cube + np.log(cube)
        )
        pending = pending[rejected]
        keys = hash_combine(keys[rejected], 0)
    return samples


def _uniform(keys: np.ndarray, stream: int = 1) -> np.ndarray:
    return ((hash_combine(keys, stream) >> 12) + 0.5) / 2**52


def _normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_uniform(keys, 2))) * np.cos(
        2 * np.pi * _uniform(keys, 3)
    )
