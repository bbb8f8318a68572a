"""Spark analytics for GPS telemetry from tagged animals."""

__version__ = "0.1.0"
