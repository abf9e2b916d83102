"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish. Given the new-table
weight w, the probability that the c customers of a dish occupy t tables is proportional to S(c, t) w^t,
where S is a generalised Stirling number (Teh, 2006). Sampling t directly reseats all of those customers in
one step, regardless of their number.

Dishes in a restaurant are coupled only through its total table count. Conditioning on an auxiliary gamma variable
sampled from that total makes them independent, so all dishes can be resampled in parallel across executors.
"""

from dataclasses import dataclass

import numpy as np

from pennant.llm import arrays

_TABULATED_CUSTOMERS = 256
_CELL_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PitmanYor:
    """One level of the hierarchy, with a per-table `discount` in (0, 1) and a positive `strength`."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def opening(self, tables: np.ndarray | float) -> np.ndarray | float:
        """Return the new-table weight for restaurants with the given table counts."""
        return self.strength + self.discount * tables

    def draw_opening(
        self, tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample the auxiliary variable that replaces the new-table weight during resampling."""
        return self.discount * rng.gamma(self.opening(tables) / self.discount)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count for each dish, given its customer count and new-table weight."""
        tables = np.minimum(customers, 1)
        log_stirling = self._log_stirling()
        multi_customer_idx = np.flatnonzero(customers > 1)
        sizes = customers[multi_customer_idx]
        for width in 2 ** np.arange(1, _TABULATED_CUSTOMERS.bit_length()):
            bucket_idx = multi_customer_idx[
                np.flatnonzero((sizes > width // 2) & (sizes <= width))
            ]
            for chunk in arrays.slice_by_size(customers[bucket_idx], _CELL_BATCH_SIZE):
                # Use one row per table count, because NumPy is slow on many short rows.
                dishes = bucket_idx[chunk]
                log_probs = log_stirling.T[1 : width + 1].take(
                    customers[dishes], axis=1
                )
                log_probs += np.arange(width)[:, None] * np.log(weights[dishes])
                cumulative = np.exp(log_probs - log_probs.max(axis=0))
                for prev_row, row in zip(cumulative, cumulative[1:]):
                    row += prev_row
                tables[dishes] += (
                    cumulative < rng.random(len(dishes)) * cumulative[-1]
                ).sum(axis=0)
        high_count_idx = multi_customer_idx[sizes > _TABULATED_CUSTOMERS]
        new_table_probs = self._share_opening(
            customers[high_count_idx], weights[high_count_idx]
        )
        tables[high_count_idx] += rng.binomial(
            customers[high_count_idx] - 1, new_table_probs
        )
        return tables

    def _log_stirling(self) -> np.ndarray:
        """Tabulate log S(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - discount * t) S(c, t)."""
        log_stirling = np.full(
            (_TABULATED_CUSTOMERS + 1, _TABULATED_CUSTOMERS + 1), -np.inf
        )
        np.fill_diagonal(log_stirling, 0)
        for c in range(1, _TABULATED_CUSTOMERS):
            existing_table_term = log_stirling[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_stirling[c + 1, 1 : c + 1] = np.logaddexp(
                log_stirling[c, :c], existing_table_term
            )
        return log_stirling

    def _share_opening(self, customers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Approximate the fraction of customers that open a table, for large customer counts.

        Uses the saddle point of the Stirling numbers' generating function: the y in (0, 1) that solves
        c = w (1 - y) y^(d - 1). The error is about one table per dish.
        """
        low = np.full(len(customers), -700.0)
        high = np.zeros(len(customers))
        for _ in range(50):
            log_y = (low + high) / 2
            too_low = -weights * np.expm1(log_y) > customers * np.exp(
                (1 - self.discount) * log_y
            )
            low = np.where(too_low, log_y, low)
            high = np.where(too_low, high, log_y)
        return np.minimum(
            -weights / self.discount * np.expm1(self.discount * low) / customers, 1
        )
