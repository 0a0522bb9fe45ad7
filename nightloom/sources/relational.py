"""Relational sources that the job extracts incrementally using a cursor."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from nightloom.clock import FULL_LOAD_FLOOR
from nightloom.functions.sql import identifier
from nightloom.operators.changes import (
    AnyAgeFilter,
    ChangeFilter,
    CursorMarks,
    RowFilter,
)
from nightloom.operators.conform import conform_columns
from nightloom.operators.reshape import project
from nightloom.operators.versions import get_state_as_of
from nightloom.schema import Schema, as_struct
from nightloom.sinks.extracts import write_extract
from nightloom.sources.base import Source
from nightloom.sources.extracts import read_csv_text
from nightloom.sources.inputs import Inputs


class SourceTable(Protocol):
    """A table to extract from."""

    def read(self, inputs: Inputs, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered."""


@dataclass(frozen=True)
class VersionLog:
    """A source table backed by a change log of row versions."""

    name: str
    key: str

    def read(self, inputs: Inputs, row_filter: RowFilter | None = None) -> DataFrame:
        return get_state_as_of(
            inputs.wide_table(self.name), self.key, inputs.night, row_filter
        )


@dataclass(frozen=True)
class RelationalSource(Source):
    """A source that extracts from a flat relational table.

    Attributes:
        table: A ``DatabaseTable`` or a :class:`VersionLog`.
        schema: The columns to extract, in order, with their types.
        changes: The filter that detects changed rows. If omitted, every extract is a full load.
        as_csv: Whether to land each extract as gzipped CSV for downstream consumers. Otherwise it goes
            straight to Parquet staging, which is much cheaper.
    """

    table: SourceTable
    schema: Schema
    changes: ChangeFilter | None = None
    as_csv: bool = True

    def read(self, inputs: Inputs, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the table's current rows, projected to the schema's columns."""
        return project(
            self.table.read(inputs, row_filter),
            [identifier(name) for name in as_struct(self.schema).names],
        )

    def extract(
        self, inputs: Inputs, since: int | CursorMarks, landing: str
    ) -> DataFrame:
        """Extract the raw rows changed since a cursor, given as epoch seconds or per-column watermarks."""
        row_filter = None
        if self.changes:
            row_filter = partial(
                self.changes.apply,
                marks=self.changes.marks_at(since) if isinstance(since, int) else since,
            )
            is_full_load = isinstance(since, int) and since <= FULL_LOAD_FLOOR
            row_filter = (
                AnyAgeFilter(row_filter)
                if is_full_load or self.changes.or_null
                else row_filter
            )
        df = self.read(inputs, row_filter)
        if not self.as_csv:
            return df
        write_extract(df, landing, "csv")
        return read_csv_text(inputs.spark, landing, self.schema)

    def check(self, raw_df: DataFrame) -> DataFrame:
        return conform_columns(raw_df, self.schema)
