"""Batch and streaming price analytics for watch listings, built on PySpark."""

__version__ = "0.1.0"
