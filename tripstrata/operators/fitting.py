"""Robust statistical models, fitted from weighted sums computed in one Spark pass per iteration.

Only a model-sized matrix is collected to the driver, so the training data can be any size.
Features and targets are SQL expressions and must not be null in training rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_PASSES = 200
DEGREES_OF_FREEDOM = 4


@dataclass(frozen=True)
class LinearModel:
    features: Sequence[str]
    coefficients: np.ndarray

    @property
    def sql(self) -> str:
        """The prediction as a SQL expression; the first coefficient is the intercept."""
        return weighted_sum_sql(self.coefficients, ["1", *self.features])


@dataclass(frozen=True)
class Ellipsoid:
    """A robust estimate of the features' multivariate location and scatter."""

    features: Sequence[str]
    centre: np.ndarray
    scatter: np.ndarray

    @property
    def offsets(self) -> list[str]:
        return [
            f"({name} - {mean:.17e}D)" for name, mean in zip(self.features, self.centre)
        ]

    @property
    def squared_distance_sql(self) -> str:
        whitening = np.linalg.inv(np.linalg.cholesky(self.scatter))
        components = (weighted_sum_sql(row, self.offsets) for row in whitening)
        return " + ".join(f"{component} * {component}" for component in components)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `anomaly_score` (the Mahalanobis distance from the centre) and `suspect` columns.

        `suspect` names the feature that contributes most to the squared distance. Rows with
        missing features are scored on their non-null features.
        """
        indices = range(len(self.features))
        bitmask = " + ".join(
            f"IF({self.features[i]} IS NULL, 0, {2**i})" for i in indices
        )
        precisions = (
            f"from_json('{self._precisions().tolist()}', 'array<array<array<double>>>')"
        )
        offsets = (f"coalesce({self.offsets[i]}, 0) AS _x{i}" for i in indices)
        contributions = {
            f"_share{i}": " + ".join(f"_x{i} * _p[{i}][{j}] * _x{j}" for j in indices)
            for i in indices
        }
        when_clauses = " ".join(
            f"WHEN _share{i} THEN '{self.features[i]}'" for i in indices
        )
        return (
            df.selectExpr("*", f"{precisions}[{bitmask}] AS _p", *offsets)
            .selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in contributions.items())
            )
            .selectExpr(
                *df.columns,
                f"sqrt(greatest({' + '.join(contributions)}, 0)) AS anomaly_score",
                f"CASE greatest({', '.join(contributions)}) {when_clauses} END AS suspect",
            )
        )

    def _precisions(self) -> np.ndarray:
        """Return the precision (inverse scatter) matrix per feature subset, indexed by bitmask."""
        n = len(self.features)
        precisions = np.zeros((2**n, n, n))
        for bitmask, precision in enumerate(precisions):
            present = [i for i in range(n) if bitmask >> i & 1]
            block = np.ix_(present, present)
            precision[block] = np.linalg.inv(self.scatter[block])
        return precisions


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    usual_error: float,
    max_passes: int = MAX_PASSES,
) -> LinearModel:
    """Fit a Huber regression with threshold `usual_error`, which caps each residual's influence.

    Converges when an iteration changes the predictions by at most a tenth of the threshold
    (weighted RMS). Logs a warning if it does not converge within `max_passes`.
    """
    weight, model = "1", None
    for _ in range(max_passes):
        moments = _compute_moments(df, ["1", *features, target], weight)
        gram, rhs = moments[:-1, :-1], moments[:-1, -1]
        previous = model
        model = LinearModel(features, np.linalg.lstsq(gram, rhs)[0])
        if previous:
            coef_change = model.coefficients - previous.coefficients
            if coef_change @ gram @ coef_change <= (usual_error / 10) ** 2:
                return model
        weight = f"1 / greatest(abs({target} - {model.sql}), {usual_error}D)"
    log.warning(
        "the regression of %s has not converged in %d passes", target, max_passes
    )
    return model


def fit_ellipsoid(
    df: DataFrame,
    features: Sequence[str],
    tolerance: float = 0.02,
    max_passes: int = MAX_PASSES,
) -> Ellipsoid:
    """Fit the centre and scatter of a Student's t distribution, which is robust to outliers.

    Converges when an iteration's relative change in scale is at most `tolerance` in every
    direction. Logs a warning if it does not converge within `max_passes`.
    """
    weight, model = "1", None
    for _ in range(max_passes):
        moments = _compute_moments(df, ["1", *features], weight)
        centre = moments[0, 1:]
        scatter = (
            moments[1:, 1:] - np.outer(centre, centre) + 1e-6 * np.eye(len(features))
        )
        previous = model
        model = Ellipsoid(features, centre, scatter)
        if previous:
            ratios = np.abs(
                np.linalg.eigvals(np.linalg.solve(previous.scatter, scatter))
            )
            if np.abs(np.sqrt(ratios) - 1).max() <= tolerance:
                return model
        weight = f"1 / ({DEGREES_OF_FREEDOM} + {model.squared_distance_sql})"
    log.warning(
        "the fit of %s has not converged in %d passes", list(features), max_passes
    )
    return model


def compute_group_effects(
    df: DataFrame, key: str, residual: str, pseudo_count: int
) -> DataFrame:
    """Return the mean residual per `key` as `effect`, shrunk towards zero by `pseudo_count`."""
    effect = F.expr(f"sum({residual}) / (count(*) + {pseudo_count})")
    return df.groupBy(key).agg(effect.alias("effect"))


def weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"{w:.17e}D * ({term})" for w, term in zip(weights, terms))
        + ")"
    )


def _compute_moments(df: DataFrame, terms: Sequence[str], weight: str) -> np.ndarray:
    """Return the weighted means of all pairwise products of `terms`. The first term must be 1."""
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    values = (f"double({term}) AS x{i}" for i, term in enumerate(terms))
    products = (f"coalesce(sum(weight * x{i} * x{j}), 0)" for i, j in pairs)
    sums = df.selectExpr(f"{weight} AS weight", *values).selectExpr(*products).first()
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums):
        moments[i, j] = moments[j, i] = total
    return moments / (moments[0, 0] or 1)
