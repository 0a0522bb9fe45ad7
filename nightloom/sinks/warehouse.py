"""Warehouse folder layout: tables, quarantine tables, landed extracts and run history."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from nightloom.folders import list_folder
from nightloom.sinks.swap import RETIRED, STAGING, recover_interrupted_swaps
from nightloom.sinks.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A warehouse or warehouse replica stored under ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/tables/{name}")

    def quarantine(self, feed: str) -> Table:
        """Return the table of a feed's records that failed schema validation."""
        return Table(self.spark, f"{self.root}/quarantine/{feed}")

    @property
    def history(self) -> Table:
        """The run history table, with one row per run, object and stage."""
        return Table(self.spark, f"{self.root}/run_history")

    def new_landing(self, feed: str) -> str:
        """Return a unique landing path for an extract, so a retry never reads files from an earlier attempt."""
        return f"{self.root}/landing/{feed}/{uuid4().hex}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{stream_name}"

    def table_names(self) -> list[str]:
        """List the names of the published tables."""
        return [
            name
            for name in list_folder(self.spark, f"{self.root}/tables")
            if self.table(name).exists()
        ]

    def unused_folders(self) -> list[str]:
        """List retired data from earlier runs and staging folders left by interrupted writes.

        A retention job may delete those that are older than every write still in progress.
        """
        unused_paths = []
        for parent in (self.root, f"{self.root}/tables", f"{self.root}/quarantine"):
            recover_interrupted_swaps(self.spark, parent)
            for folder in (f"{parent}/{RETIRED}", f"{parent}/{STAGING}"):
                unused_paths += [
                    f"{folder}/{name}" for name in list_folder(self.spark, folder)
                ]
        return unused_paths

    def register_views(self) -> None:
        """Register each published table as a temporary view of the same name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)
