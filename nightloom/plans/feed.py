"""Declarative definition of a warehouse data object."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from nightloom.operators.changes import ChangeFilter
from nightloom.operators.quality import get_valid_rows
from nightloom.plans.rules import WriteStrategy
from nightloom.sinks.table import Table
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.base import Source


@dataclass(frozen=True)
class Feed:
    """A data object's source, transformations and write strategy.

    Attributes:
        name: The object's name in the manifest, also used as its table name.
        budget: The maximum number of invalid records to skip per delivery. A delivery with more is rejected.
        transforms: Functions applied in order to the valid rows. They must preserve the delivery columns.
        changes: Selects changed rows by the feed's cursor, for dumps that also contain unchanged rows.
        require_rows: Whether to reject a delivery that yields no rows.
        stamp: The name of an optional audit column holding the run date on which each row was loaded.
        full_dumps: Whether each delivery is a full snapshot, so that ``FULL`` mode does not replay earlier ones.
    """

    name: str
    source: Source
    rule: WriteStrategy
    budget: int = 0
    transforms: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    changes: ChangeFilter | None = None
    require_rows: bool = False
    stamp: str | None = None
    full_dumps: bool = False

    def with_source(self, **overrides) -> "Feed":
        """Return a copy of this feed with the given source settings overridden."""
        return replace(self, source=replace(self.source, **overrides))

    def cleaned(self, checked_df: DataFrame) -> DataFrame:
        """Return the valid rows with the feed's transforms applied."""
        return reduce(
            lambda df, transform: transform(df),
            self.transforms,
            get_valid_rows(checked_df),
        )

    def table(self, warehouse: Warehouse, report: str | None = None) -> Table:
        """Return the feed's table, or the table for ``report`` if given."""
        table = warehouse.table(self.name)
        return table.sibling(report) if report else table

    def tables(self, warehouse: Warehouse) -> list[Table]:
        """Return all tables that the feed writes to."""
        reports = self.source.report_names
        return [
            table
            for report in reports
            for table in self.rule.tables(self.table(warehouse, report))
        ]
