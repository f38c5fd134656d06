"""Moments of a set of columns, from which many least-squares models follow without reading the rows again.

Row count, means and centred cross-products add up over parts of the data. They also hold those of every subset of the
columns. So one pass over the rows serves a model on all rows and on each part, or a comparison of many feature sets.
The moments have a few hundred numbers for each group, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from eventlens.operators.least_squares import RANK_TOL, FitSpec, _plain, _solve, _summarise

#: Columns that vary by less count as constant.
CONSTANT = 1e-9


@dataclass(frozen=True)
class Moments:
    """Of the target, which comes first, and the features."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        apart = rows - mean
        return cls(len(rows), mean, apart.T @ apart, rows.min(axis=0), rows.max(axis=0))

    @classmethod
    def of_record(cls, record: dict, features: int) -> Moments:
        """From a row of :func:`eventlens.operators.least_squares.moments`. The target's range is not in it."""
        names = _names(features)
        scatter = np.zeros((features + 1, features + 1))
        for a, b in zip(*np.triu_indices(features + 1)):
            scatter[a, b] = scatter[b, a] = record[f"c{names[a]}{names[b]}"] * record["n"]
        low, high = (np.array([np.nan] + [record[side + name] for name in names[1:]], float) for side in ("lo", "hi"))
        return cls(int(record["n"]), np.array([record["m" + name] for name in names], float), scatter, low, high)

    def __add__(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n),
                       self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n),
                       np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def subset(self, features: Sequence[int]) -> Moments:
        """The target and the features at these places, counted from 1."""
        at = [0, *features]
        return Moments(self.n, self.mean[at], self.scatter[np.ix_(at, at)], self.low[at], self.high[at])

    def record(self, tolerance: float = CONSTANT) -> dict:
        """As a row of moments for the solver."""
        names = _names(len(self.mean) - 1)
        out = {"n": self.n, "n_bad": 0} | {"m" + name: self.mean[k] for k, name in enumerate(names)}
        for a, b in zip(*np.triu_indices(len(names))):
            out[f"c{names[a]}{names[b]}"] = self.scatter[a, b] / self.n
        high = np.where(self.high - self.low < tolerance, self.low, self.high)
        for k, name in enumerate(names[1:], 1):
            out |= {"lo" + name: self.low[k], "hi" + name: high[k]}
        return out

    def fit(self, tolerance: float = CONSTANT) -> tuple[int, float]:
        """Rank of the design, constant included, and the sum of squared residuals."""
        solved = _solve(self.record(tolerance), FitSpec("_y", tuple(_names(len(self.mean) - 1)[1:]), ()))
        return solved.rank, self._residual(solved.gamma_p, solved.rank)

    def forecast(self, features: Sequence[float]) -> tuple[float, float, float, int]:
        """For a new row: the fitted value, its variance in units of the residuals', their sum of squares and degrees of freedom."""
        solved = _solve(self.record(0.0), FitSpec("_y", tuple(_names(len(self.mean) - 1)[1:]), ()))
        row = np.array([1.0, *features])
        apart = (solved.proj @ solved.P).T @ row
        spread = apart[0] ** 2 / self.n + apart[1:] @ solved.ginv @ apart[1:]
        return float(row @ solved.beta), float(spread), self._residual(solved.gamma_p, solved.rank), self.n - solved.rank

    def _residual(self, slopes: np.ndarray, rank: int) -> float:
        """What is left of the target's scatter. Sums within rounding of 0 are 0."""
        total = self.scatter[0, 0]
        left = total - 2 * slopes @ self.scatter[1:, 0] + slopes @ self.scatter[1:, 1:] @ slopes
        return 0.0 if self.n <= rank or left < RANK_TOL * total else float(left)

    def summary(self, names: Sequence[str], intercept: str = "auto", tolerance: float = 0.0) -> dict:
        """Coefficients with classical errors and fit statistics, as in a fit's summary."""
        spec = FitSpec("_y", tuple(_names(len(names))[1:]), tuple(names), intercept=intercept)
        record = self.record(tolerance)
        solved = _solve(record, spec)
        return _plain(_summarise(record, {"ssr": self._residual(solved.gamma_p, solved.rank)}, spec))


def _names(features: int) -> list[str]:
    return ["_y", *(f"_x{k}" for k in range(features))]
