"""Spark jobs that keep university records consistent and derive results from them."""

__version__ = "0.1.0"
