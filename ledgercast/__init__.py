"""Renewal analytics for an insurance broker's revenue ledger, on PySpark."""

__version__ = "0.1.0"
