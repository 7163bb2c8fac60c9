"""Batch and streaming bank-transaction ledgers on PySpark."""

__version__ = "0.1.0"
