"""Ingestion, maintenance and analysis of market tick data on Apache Spark."""

__version__ = "0.1.0"
