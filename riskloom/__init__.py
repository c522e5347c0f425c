"""Fraud scoring and risk analytics for mobile-money transactions, on Apache Spark."""

__version__ = "0.1.0"
