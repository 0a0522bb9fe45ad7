"""Incremental ingestion and table maintenance for a Parquet warehouse, written with PySpark."""

__version__ = "0.1.0"
