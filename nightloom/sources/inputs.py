"""Look up a run's raw inputs by name."""

from collections.abc import Mapping
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightloom.session import bind_to_session
from nightloom.task_sizes import create_small_task_session


class Inputs:
    """A folder with one Parquet table, ``<name>.parquet``, per input.

    ``tables`` supplies inputs stored elsewhere, such as a folder of fetched files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.night: date | None = None
        self._tables = dict(tables or {})
        self._wide_tables = dict(self._tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(self.spark, name)
        return self._tables[name]

    def wide_table(self, name: str) -> DataFrame:
        """Read an input in small splits, to limit the rows each task decodes and spread one date across many tasks."""
        if name not in self._wide_tables:
            self._wide_tables[name] = bind_to_session(
                self.spark, self._read(create_small_task_session(self.spark), name)
            )
        return self._wide_tables[name]

    def on(self, run_date: date) -> "Inputs":
        """Return a copy of the inputs for replaying a past run, with version logs read as of ``run_date``."""
        replay_inputs = copy(self)
        replay_inputs.night = run_date
        return replay_inputs

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.folder is None:
            raise KeyError(f"there is no input named {name!r}")
        return spark.read.parquet(f"{self.folder}/{name}.parquet")
