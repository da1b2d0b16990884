"""Tabular feature engineering, model validation and daily scoring on PySpark."""

__version__ = "0.1.0"
