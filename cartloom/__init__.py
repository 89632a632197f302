"""Warehouse, analytics and forecasting jobs for an online marketplace, on Apache Spark."""

__version__ = "0.1.0"
