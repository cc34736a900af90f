"""Tillhouse: a retail data lake on plain PySpark, from raw extracts to reports."""

__version__ = "0.1.0"
