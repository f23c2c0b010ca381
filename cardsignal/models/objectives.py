"""Objective functions for gradient-boosted trees."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from cardsignal.functions import losses

# Keeps the Newton step defined for a row that is already predicted perfectly.
MIN_HESSIAN = 1e-12


def _identity(value):
    return value


@dataclass(frozen=True)
class Objective:
    """A loss function defined on a row's label and the model's raw score.

    Attributes:
        metric: The metric monitored for early stopping.
        gradient: The first derivative of the loss with respect to the score.
        hessian: The second derivative of the loss with respect to the score.
        max_step: The maximum absolute Newton step for a single row.
        to_prediction: Converts a raw score to a prediction.
        start: Converts the mean training label to the initial score for boosting.
    """

    metric: str
    gradient: Callable[[Column, Column], Column]
    hessian: Callable[[Column, Column], Column]
    max_step: float = math.inf
    to_prediction: Callable[[Column], Column] = _identity
    start: Callable[[float], float] = _identity

    def derivatives(self, label: Column, score: Column) -> dict[str, Column]:
        """Return the ``gradient`` and ``hessian`` columns.

        A lower bound on the Hessian caps each row's step without shifting the optimum.
        """
        gradient = self.gradient(label, score)
        lower_bounds = F.abs(gradient) / self.max_step, lit(MIN_HESSIAN)
        return {
            "gradient": gradient,
            "hessian": greatest(self.hessian(label, score), *lower_bounds),
        }


def _log_odds(share: float) -> float:
    share = min(max(share, losses.PROBABILITY_CLIP), 1 - losses.PROBABILITY_CLIP)
    return math.log(share / (1 - share))


OBJECTIVES = {
    "squared": Objective(
        "rmse",
        gradient=lambda label, score: score - label,
        hessian=lambda _label, _score: lit(1.0),
    ),
    "logistic": Objective(
        "log_loss",
        gradient=lambda label, score: losses.sigmoid(score) - label,
        hessian=lambda _label, score: losses.sigmoid(score) * losses.sigmoid(-score),
        max_step=4.0,
        to_prediction=losses.sigmoid,
        start=_log_odds,
    ),
    "quartic": Objective(
        "quartic_loss", losses.quartic_gradient, losses.quartic_hessian
    ),
}
