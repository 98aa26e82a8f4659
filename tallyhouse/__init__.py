"""Spark jobs for cumulative case and death counts reported by location and day."""

__version__ = "0.1.0"
