"""Earthquake, weather-alert and storm analytics on Apache Spark."""

__version__ = "0.1.0"
