"""Spark jobs that identify which non-selling store items need staff attention."""

__version__ = "0.1.0"
