"""Replenishment analytics for grocery order data, on PySpark."""

__version__ = "0.1.0"
