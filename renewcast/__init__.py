"""Membership renewal and churn analytics on Apache Spark."""

__version__ = "0.1.0"
