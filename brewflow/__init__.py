"""Batch and streaming analytics for drink and nutrition records on Apache Spark."""

__version__ = "0.2.0"
