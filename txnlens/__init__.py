"""Fraud scoring and reconciliation of card payments on Apache Spark."""

__version__ = "0.1.0"
