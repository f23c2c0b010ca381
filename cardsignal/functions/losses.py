"""Per-row loss functions and their derivatives for gradient boosting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, log, when

PROBABILITY_CLIP = 1e-15


def squared_error(label: Column, prediction: Column) -> Column:
    return (label - prediction) ** 2


def absolute_error(label: Column, prediction: Column) -> Column:
    return F.abs(label - prediction)


def cross_entropy(label: Column, probability: Column) -> Column:
    """Return binary cross-entropy, clipping probabilities so the loss stays finite at 0 and 1."""
    low, high = PROBABILITY_CLIP, 1 - PROBABILITY_CLIP
    clipped = (
        when(probability < low, low)
        .when(probability > high, high)
        .otherwise(probability)
    )
    return -log(when(label == 1, clipped).when(label == 0, 1 - clipped))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def quartic_error(label: Column, prediction: Column) -> Column:
    return (label - prediction) ** 4


def quartic_gradient(label: Column, prediction: Column) -> Column:
    return 4 * (prediction - label) ** 3


def quartic_hessian(label: Column, prediction: Column) -> Column:
    return 12 * (prediction - label) ** 2
