"""Base classes for data sources."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, greatest, lit

from nightloom.sources.inputs import Inputs


class Source(ABC):
    """Base class for sources that provide raw rows and validate them.

    A *delivery* is a batch of rows that is accepted or rejected as a whole. It is identified by up to
    three columns; a source that defines none of them provides one delivery at a time.

    Attributes:
        night_column: Column holding the date on which a row arrived.
        day_column: Column holding the date that a daily report covers.
        report_column: Column holding the report name, for sources with several reports, each with its own table.
    """

    night_column: str | None = None
    day_column: str | None = None
    report_column: str | None = None

    @property
    def delivery_columns(self) -> list[str]:
        return [
            column
            for column in (self.night_column, self.day_column, self.report_column)
            if column
        ]

    @property
    def report_names(self) -> Sequence[str | None]:
        return [None]

    @abstractmethod
    def check(self, raw_df: DataFrame) -> DataFrame:
        """Cast raw rows to their types and flag invalid ones. Every delivery retains at least one row."""

    def narrow(self, df: DataFrame, report: str | None) -> DataFrame:
        """Drop the columns that do not belong in a report's table."""
        return df


class LandedSource(Source):
    """A source whose deliveries have already been exported or fetched by an upstream process.

    Attributes:
        lag: Number of days between a daily report's date and the run that loads it.
    """

    lag: int = 0

    @abstractmethod
    def fetch(self, inputs: Inputs) -> DataFrame:
        """Return the raw rows of all deliveries."""

    def fetch_days(self, inputs: Inputs, run_dates: Sequence[date]) -> DataFrame:
        """Return all deliveries whose report date is one of ``run_dates`` minus the lag."""
        if not self.day_column:
            raise ValueError("only a daily report can be loaded by run date")
        report_dates = [run_date - timedelta(days=self.lag) for run_date in run_dates]
        return self.fetch(inputs).filter(col(self.day_column).isin(report_dates))

    def fetch_due(
        self, inputs: Inputs, start_date: date | None, end_date: date
    ) -> DataFrame:
        """Return the deliveries due in an inclusive date range. A daily report is not due until its lag has elapsed."""
        due_date = col(self.night_column)
        if self.day_column:
            due_date = greatest(due_date, date_add(self.day_column, self.lag))
        df = self.fetch(inputs).filter(due_date <= lit(end_date))
        return df if start_date is None else df.filter(due_date >= lit(start_date))

    def due_on(self, arrival_date: date, report_date: date | None) -> date:
        """Return the date on which a delivery is due to be loaded."""
        return (
            max(arrival_date, report_date + timedelta(days=self.lag))
            if report_date
            else arrival_date
        )
