"""Predict a loyalty score per payment card from its purchase logs, on Apache Spark."""

__version__ = "0.3.0"
