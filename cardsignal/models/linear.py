"""Linear models for blending the predictions of several base models.

All except the Huber model are solved from ``Moments`` whose last entry is the target. Spark scans
the data once, leaving a small system with one unknown per base model. Inputs are centred but not
scaled, and the intercept is never regularised.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, when

from cardsignal.functions.literals import array_literal_sql, literal_sql
from cardsignal.operators.moments import Moments, InsufficientRowsError

# Bayesian ridge: the non-informative Gamma prior on both precisions, and the stopping criteria.
GAMMA_PRIOR = 1e-6
MAX_EVIDENCE_ITERATIONS = 300
EVIDENCE_TOLERANCE = 1e-3

RANK_TOLERANCE = 1e-13

DESCENT_SWEEPS = 100_000
DESCENT_TOLERANCE = 1e-11

HUBER_EPSILON = 1.35
HUBER_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def squared_error(self, moments: Moments) -> float:
        """Compute the sum of squared errors from ``moments`` without rescanning the data."""
        residual_coefs = np.append(-self.weights, 1.0)
        bias = residual_coefs @ moments.mean - self.intercept
        return float(
            max(residual_coefs @ moments.scatter @ residual_coefs, 0.0)
            + moments.count * bias**2
        )

    def rmse(self, moments: Moments) -> float:
        return (self.squared_error(moments) / moments.count) ** 0.5


@dataclass(frozen=True)
class BayesianModel(LinearModel):
    noise_precision: float
    weight_precision: float


@dataclass(frozen=True)
class HuberModel(LinearModel):
    scale: float
    objective: float


def ridge(moments: Moments, penalty: float) -> LinearModel:
    """Minimise SSE + penalty * w'w, returning the minimum-norm solution if it is not unique."""
    gram = moments.scatter[:-1, :-1] + penalty * np.eye(len(moments.mean) - 1)
    weights = (
        np.linalg.pinv(gram, rcond=RANK_TOLERANCE, hermitian=True)
        @ moments.scatter[:-1, -1]
    )
    return _with_intercept(weights, moments)


def bayesian_ridge(moments: Moments) -> BayesianModel:
    """Fit a ridge regression with the penalty chosen by evidence maximisation (MacKay, 1992)."""
    variance = moments.scatter[-1, -1] / moments.count
    if variance <= (1e-14 * moments.mean[-1]) ** 2:
        raise InsufficientRowsError(
            "a Bayesian ridge needs at least two distinct targets"
        )
    eigenvalues = np.linalg.eigvalsh(moments.scatter[:-1, :-1]).clip(min=0)
    noise_precision = 1 / variance
    weight_precision = 1.0
    prior = 2 * GAMMA_PRIOR

    previous_weights = np.full(len(eigenvalues), np.inf)
    for _ in range(MAX_EVIDENCE_ITERATIONS):
        penalty = weight_precision / noise_precision
        model = ridge(moments, penalty)
        effective_dof = np.sum(eigenvalues / (eigenvalues + penalty))
        weight_precision = (effective_dof + prior) / (
            model.weights @ model.weights + prior
        )
        sse = model.squared_error(moments)
        noise_precision = (moments.count - effective_dof + prior) / (sse + prior)
        if np.abs(model.weights - previous_weights).sum() < EVIDENCE_TOLERANCE:
            break
        previous_weights = model.weights
    final_model = ridge(moments, weight_precision / noise_precision)
    return BayesianModel(
        final_model.weights, final_model.intercept, noise_precision, weight_precision
    )


def elastic_net(moments: Moments, l1: float, l2: float) -> LinearModel:
    """Minimise SSE / 2n + l1 * sum|w| + l2 / 2 * w'w by coordinate descent."""
    covariance = moments.scatter / moments.count
    gram = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    weights = np.zeros(len(target_cov))
    for _ in range(DESCENT_SWEEPS):
        previous_weights = weights.copy()
        for i, variance in enumerate(gram.diagonal()):
            residual_cov = target_cov[i] - gram[i] @ weights + variance * weights[i]
            soft_thresholded = residual_cov - np.clip(residual_cov, -l1, l1)
            weights[i] = soft_thresholded / (variance + l2) if soft_thresholded else 0.0
        if np.abs(weights - previous_weights).max() < DESCENT_TOLERANCE:
            return _with_intercept(weights, moments)
    raise ArithmeticError(
        f"coordinate descent did not converge in {DESCENT_SWEEPS} sweeps"
    )


def huber(rows: DataFrame, features_col: str, moments: Moments) -> HuberModel:
    """Fit a Huber regression of ``label`` on the array column ``features_col``.

    The loss is linear for outliers. The weights and a scale s jointly minimise the sum of
    s + s * H(residual / s) plus a small penalty on w'w (Owen, 2007). ``rows`` is scanned several
    times, and ``moments`` must be computed from the same rows.
    """
    # Base predictions are nearly collinear. Rotating them onto their principal axes preserves w'w
    # and converges in far fewer passes. Zero-variance axes get zero weight.
    eigenvalues, axes = np.linalg.eigh(moments.scatter[:-1, :-1])
    axes = axes * (eigenvalues > RANK_TOLERANCE * eigenvalues.max())
    feature_means = moments.mean[:-1]
    projection_sql = " + ".join(
        f"axis[{i}] * ({features_col}[{i}] - {literal_sql(mean)})"
        for i, mean in enumerate(feature_means.tolist())
    )
    rotation_sql = f"transform({array_literal_sql(axes.T.tolist(), 'array<double>')}, axis -> {projection_sql})"
    train_df = rows.select(
        "label", array_to_vector(expr(rotation_sql)).alias("features")
    )
    model = LinearRegression(
        loss="huber",
        epsilon=HUBER_EPSILON,
        regParam=HUBER_PENALTY / moments.count,
        standardization=False,
        maxIter=1_000,
        tol=1e-9,
    ).fit(train_df)

    scaled_residual = F.abs(col("label") - col("prediction")) / model.scale
    linear_loss = 2 * HUBER_EPSILON * scaled_residual - HUBER_EPSILON**2
    loss = when(scaled_residual <= HUBER_EPSILON, scaled_residual**2).otherwise(
        linear_loss
    )
    mean_loss = model.transform(train_df).agg(avg(loss)).first()[0]
    weights = axes @ model.coefficients.toArray()
    objective = (
        model.scale * (1 + mean_loss)
        + HUBER_PENALTY * (weights @ weights) / moments.count
    )
    return HuberModel(
        weights, model.intercept - weights @ feature_means, model.scale, objective
    )


def _with_intercept(weights: np.ndarray, moments: Moments) -> LinearModel:
    return LinearModel(weights, float(moments.mean[-1] - weights @ moments.mean[:-1]))


# "sgd" is the solution that stochastic gradient descent converges to with a weight decay of 1e-4.
SOLVERS: dict[str, Callable[[Moments], LinearModel]] = {
    "bayesian_ridge": bayesian_ridge,
    "least_squares": partial(ridge, penalty=0.0),
    "ridge": partial(ridge, penalty=1.0),
    "sgd": lambda moments: ridge(moments, penalty=1e-4 * moments.count),
    "lasso": partial(elastic_net, l1=1.0, l2=0.0),
    "elastic_net": partial(elastic_net, l1=0.5, l2=0.5),
}
