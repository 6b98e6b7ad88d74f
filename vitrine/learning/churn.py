"""Churn prediction: the probability that a buyer makes no purchase in the next quarter.

Uses the modified beta-geometric (MBG/NBD) model of Batislam, Denizel and Filiztekin (2007). Each
buyer purchases on random days at an individual rate and may drop out permanently after any
purchase. Purchase rates are gamma-distributed and dropout probabilities are beta-distributed. The
four parameters are fitted on the full observation period, so the history can be shorter than the
prediction horizon.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.scratch import checkpoint

# Per buyer: repeat purchase days, days from first to last purchase, and days since the last one.
_HISTORY_COLUMNS = ("returns", "active_days", "recency_days")

# Bin buyers on a log scale (values within about a sixth) to bound the rows collected to the driver.
_BINS_PER_LOG_UNIT = 6

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


class ChurnModel(NamedTuple):
    """MBG/NBD model parameters. The defaults serve as the prior.

    Attributes:
        visits: Shape of the gamma distribution of daily purchase rates.
        days: Rate parameter of that gamma distribution.
        leaves: First shape parameter of the beta distribution of dropout probabilities.
        stays: Second shape parameter of that beta distribution.
    """

    visits: float = 1.0
    days: float = 60.0
    leaves: float = 1.0
    stays: float = 5.0

    @classmethod
    def fit(cls, histogram: np.ndarray) -> ChurnModel:
        """Fit the MAP estimate from rows of ``_HISTORY_COLUMNS`` values and a buyer count."""
        prior = np.log(cls())

        def loss(log_params: np.ndarray) -> float:
            return ((log_params - prior) ** 2).sum() / 2 - cls(
                *np.exp(log_params)
            )._log_likelihood(histogram)

        return cls(*np.exp(_minimise(loss, prior)).tolist())

    def chance_of_no_visit(self, horizon: int) -> Column:
        """Return the probability of no purchase in ``horizon`` days, with or without dropout."""
        frequency, active_days, recency = map(F.col, _HISTORY_COLUMNS)
        shape = frequency + self.visits
        rate = active_days + recency + self.days
        dropout_odds = (
            self.leaves / (frequency + self.stays) * (rate / (rate - recency)) ** shape
        )
        return 1 - (1 - (rate / (rate + horizon)) ** shape) / (1 + dropout_odds)

    def _log_likelihood(self, histogram: np.ndarray) -> float:
        frequency, active_days, recency, buyer_counts = histogram.T
        unique_frequencies, inverse = np.unique(frequency, return_inverse=True)

        def log_rising(start: float) -> np.ndarray:
            return (_log_gamma(start + unique_frequencies) - math.lgamma(start))[
                inverse
            ]

        shape = frequency + self.visits
        concentration = self.leaves + self.stays
        log_purchases = (
            log_rising(self.visits) + log_rising(self.stays) - log_rising(concentration)
        )
        log_dropout = math.log(self.leaves) - shape * np.log(self.days + active_days)
        log_alive = np.log(self.stays + frequency) - shape * np.log(
            self.days + active_days + recency
        )
        log_mixture = np.logaddexp(log_dropout, log_alive) - np.log(
            concentration + frequency
        )
        return float(
            buyer_counts
            @ (self.visits * math.log(self.days) + log_purchases + log_mixture)
        )


def predict_churn(sales: DataFrame, cutoff: date, horizon: int = 92) -> DataFrame:
    """Predict each buyer's probability of no purchase in the ``horizon`` days after ``cutoff``.

    Sales after the cutoff are used only for ``churned``, the ground-truth label for evaluation.
    """
    age_days = F.datediff(F.lit(cutoff), "data_venda")
    observed_age = F.when(age_days >= 0, age_days)
    buyers = checkpoint(
        sales.select(F.col("id_cliente").alias("cliente_id"), "data_venda")
        .distinct()
        .groupBy("cliente_id")
        .agg(
            (F.count(observed_age) - 1).alias("returns"),
            (F.max(observed_age) - F.min(observed_age)).alias("active_days"),
            F.min(observed_age).alias("recency_days"),
            (F.count_if(age_days.between(-horizon, -1)) == 0).alias("churned"),
        )
        .where("returns >= 0")
    )
    bins = [F.round(F.log1p(name) * _BINS_PER_LOG_UNIT) for name in _HISTORY_COLUMNS]
    binned = buyers.groupBy(bins).agg(
        F.array(*map(F.avg, _HISTORY_COLUMNS), F.count("*")).alias("row")
    )
    histogram = np.array(
        sorted(row for (row,) in binned.select("row").collect())
    ).reshape(-1, 4)
    probability = (
        ChurnModel.fit(histogram).chance_of_no_visit(horizon).alias("churn_probability")
    )
    return buyers.select("cliente_id", "recency_days", "churned", probability)


def _minimise(loss: Callable[[np.ndarray], float], point: np.ndarray) -> np.ndarray:
    """Minimise ``loss`` by Newton's method with finite differences and backtracking line search."""
    offsets = 1e-3 * np.eye(len(point))

    def gradient(func: Callable, x: np.ndarray) -> np.ndarray:
        return (
            np.array([func(x + offset) - func(x - offset) for offset in offsets]) / 2e-3
        )

    for _ in range(100):
        eigvals, eigvecs = np.linalg.eigh(gradient(lambda x: gradient(loss, x), point))
        step = eigvecs @ (
            gradient(loss, point) @ eigvecs / np.maximum(np.abs(eigvals), 1)
        )
        step = step / max(np.abs(step).max(), 1)
        current_loss = loss(point)
        while loss(point - step) > current_loss:
            step /= 2
        point = point - step
        if np.abs(step).max() < 1e-4:
            break
    return point
