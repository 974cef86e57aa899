"""Spark jobs for regional electricity readings: delivery, monitoring, quality checks and forecasting."""

__version__ = "0.1.0"
