"""Reference implementation of the Bayesian ridge blend, computed from full in-memory matrices."""

import numpy as np
import pandas as pd


def fit_bayesian_ridge(
    features: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Return the coefficients (weights, then intercept) and the noise and weight precisions."""
    x = features - features.mean(axis=0)
    y = target - target.mean()
    noise_precision, weight_precision, history = 1 / y.var(), 1.0, []

    def posterior_covariance() -> np.ndarray:
        return np.linalg.inv(
            noise_precision * x.T @ x + weight_precision * np.eye(x.shape[1])
        )

    for _ in range(300):
        covariance = posterior_covariance()
        history.append(weights := noise_precision * covariance @ x.T @ y)
        effective_dof = x.shape[1] - weight_precision * np.trace(covariance)
        weight_precision = (effective_dof + 2e-6) / (np.sum(weights**2) + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.sum((y - x @ weights) ** 2) + 2e-6
        )
        if len(history) > 1 and np.abs(weights - history[-2]).sum() < 1e-3:
            break
    weights = noise_precision * posterior_covariance() @ x.T @ y
    return np.append(weights, np.mean(target - features @ weights)), (
        noise_precision,
        weight_precision,
    )


def stacked_predictions(
    features: pd.DataFrame, target: pd.Series, folds: pd.Series
) -> np.ndarray:
    """Return out-of-fold predictions, averaging all fold models for rows without a fold."""
    values, target, folds = (
        features.to_numpy(),
        target.to_numpy(),
        folds.to_numpy(dtype=float),
    )
    is_labelled, preds_by_fold = ~np.isnan(folds), {}
    for fold in np.unique(folds[is_labelled]):
        train_mask = is_labelled & (folds != fold)
        coefficients, _precisions = fit_bayesian_ridge(
            values[train_mask], target[train_mask]
        )
        preds_by_fold[fold] = values @ coefficients[:-1] + coefficients[-1]
    all_preds = list(preds_by_fold.values())
    return np.select(
        [folds == fold for fold in preds_by_fold], all_preds, np.mean(all_preds, axis=0)
    )
