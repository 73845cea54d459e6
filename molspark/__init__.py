"""Compound similarity search and library maintenance on Apache Spark."""

__version__ = "0.1.0"
