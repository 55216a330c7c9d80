"""Linear classifiers fitted to the optimum, with a measured bound on what is left.

Both models minimise sum(loss) + ||w||^2 / (2 C) with a free intercept.
Each Newton step takes two passes over the rows: every partition adds up loss,
gradient and curvature, then the loss along the step.  Only these sums, as many
as the square of the number of features, reach the driver.  So any number of partitions can take
part, and the result does not depend on how rows are dealt out.

The hinge loss has a kink, so it is rounded off, first widely and then ever
more narrowly.  The distance to the optimum is measured by the dual problem:
its value at any feasible point is a lower bound of the minimum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The greatest accepted share of the objective by which it may exceed the minimum.
MAX_GAP = {"logistic": 1e-9, "hinge": 1e-3}

#: Widths over which the kink of a loss is rounded, one after the other; the logistic loss has none.
WIDTHS = {"logistic": (0.0,), "hinge": tuple(4.0**-k for k in range(-1, 9))}

#: Newton steps at one width, at most, and the shares of a step that are tried.
MAX_STEPS = 30
SHARES = 2.0 ** -np.arange(30)


@dataclass(frozen=True)
class LinearModel:
    """``gap`` is a proven bound of (objective - minimum) / objective."""

    weights: tuple[float, ...]
    intercept: float
    gap: float

    def score(self, features: str = "features") -> Column:
        """Positive for class 1."""
        products = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(products, F.lit(self.intercept), lambda total, p: total + p)

    def probability(self, features: str = "features") -> Column:
        return 1 / (1 + F.exp(-self.score(features)))


def _logistic(margin: np.ndarray, _: float) -> tuple[np.ndarray, ...]:
    """Loss, dual variable (the slope), curvature and share of the dual objective for each row."""
    slope = 0.5 * (1 - np.tanh(margin / 2))
    entropy = lambda p: np.where(p > 0, -p * np.log(np.maximum(p, 1e-300)), 0.0)
    return np.logaddexp(0, -margin), slope, slope * (1 - slope), entropy(slope) + entropy(1 - slope)


def _hinge(margin: np.ndarray, width: float) -> tuple[np.ndarray, ...]:
    """As ``_logistic`` for the hinge loss, its kink rounded over ``width``; the loss is the exact one."""
    slope = np.clip((1 - margin) / width, 0, 1)
    return np.maximum(1 - margin, 0), slope, ((slope > 0) & (slope < 1)) / width, slope


LOSSES = {"logistic": _logistic, "hinge": _hinge}


def _rounded(loss: str, margin: np.ndarray, width: float) -> np.ndarray:
    """The loss that a step lowers: the hinge loss with its kink rounded, or the logistic loss."""
    if loss == "logistic":
        return np.logaddexp(0, -margin)
    slope = np.clip((1 - margin) / width, 0, 1)
    return slope * (1 - margin) - width * slope * slope / 2


def _signed_rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Features and a 1 for the intercept, negative for class 0, so that a product with the weights is the margin."""
    x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size - 1)
    return np.column_stack((x, np.ones(len(batch)))) * np.where(batch.column(1).to_numpy(zero_copy_only=False) > 0, 1.0, -1.0)[:, None]


def _total(rows: DataFrame, size: int, length: int, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``add(signed rows)`` over all rows, added up in every partition first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((add(_signed_rows(batch, size)) for batch in batches), np.zeros(length))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["cell", "v"])

    parts = rows.select("features", "label").mapInArrow(run, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    found = np.zeros(length)
    found[parts["cell"].to_numpy()] = parts["v"].to_numpy()
    return found


def _slopes(rows: DataFrame, loss: str, beta: np.ndarray, width: float) -> tuple[float, float, np.ndarray, np.ndarray]:
    """(loss, dual share, slope-weighted rows, curvature) of all rows; the last weight is the intercept."""
    size = len(beta)

    def add(x: np.ndarray) -> np.ndarray:
        losses, slope, bend, dual = LOSSES[loss](x @ beta, width)
        return np.concatenate(([losses.sum(), dual.sum()], slope @ x, ((x * bend[:, None]).T @ x).ravel()))

    found = _total(rows, size, 2 + size + size * size, add)
    return found[0], found[1], found[2 : 2 + size], found[2 + size :].reshape(size, size)


def _along(rows: DataFrame, loss: str, beta: np.ndarray, step: np.ndarray, width: float) -> np.ndarray:
    """Rounded loss of all rows after each of the shares ``SHARES`` of a step."""

    def add(x: np.ndarray) -> np.ndarray:
        start, move = x @ beta, x @ step
        return np.array([_rounded(loss, start + share * move, width).sum() for share in SHARES])

    return _total(rows, len(beta), len(SHARES), add)


def fit_linear(rows: DataFrame, n_features: int, loss: str = "logistic", c: float = 1.0, max_gap: float | None = None) -> LinearModel:
    """Fit on ``features`` (array of doubles without nulls) and ``label`` (0 or 1).

    ``rows`` are read twice for each step, so they should be stored or cached.
    Features should be on like scales.  Without rows all weights are 0.
    """
    aim = MAX_GAP[loss] if max_gap is None else max_gap
    penalty = np.append(np.full(n_features, 1 / c), 0.0)
    beta, width = np.zeros(n_features + 1), WIDTHS[loss][0]
    for width in WIDTHS[loss]:
        for _ in range(MAX_STEPS):
            total, dual, pull, curvature = _slopes(rows, loss, beta, width)
            total += 0.5 * penalty @ (beta * beta)
            # pull[-1] is 0 at the optimum of the intercept; only then is the dual value a bound.
            gap = (total - dual + 0.5 * c * (pull[:-1] @ pull[:-1])) / max(total, 1e-300)
            slope = penalty * beta - pull
            step = -np.linalg.lstsq(curvature + np.diag(penalty + 1e-9), slope, rcond=None)[0]
            if -(slope @ step) <= 1e-10 * max(total, 1e-300):
                break
            after = beta + np.outer(SHARES, step)
            beta = after[np.argmin(_along(rows, loss, beta, step, width) + 0.5 * (after * after) @ penalty)]
        if gap <= aim:
            break
    return LinearModel(tuple(beta[:-1].tolist()), float(beta[-1]), max(0.0, float(gap)))
