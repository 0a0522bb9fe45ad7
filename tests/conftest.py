"""Makes the shared fixtures available to every test."""

from tests.support.fixtures import data_folders, frame, spark, table, warehouse

__all__ = ["data_folders", "frame", "spark", "table", "warehouse"]
