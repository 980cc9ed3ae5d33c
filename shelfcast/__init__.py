"""Demand forecasting and inventory allocation for a retail chain, built on Spark."""

__version__ = "0.1.0"
