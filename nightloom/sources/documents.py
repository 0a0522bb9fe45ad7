"""Nightly dumps of document collections and daily exports of analytics events."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightloom.operators.conform import conform_documents
from nightloom.operators.properties import NameRules, conform_events
from nightloom.operators.quality import mark_all_valid
from nightloom.schema import DocumentSchema
from nightloom.session import rebalance_scan
from nightloom.sources.base import LandedSource
from nightloom.sources.inputs import Inputs


@dataclass(frozen=True)
class DocumentDump(LandedSource):
    """A JSON Lines dump of one collection, read from an input with columns ``feed``, ``extract_date`` and ``doc``."""

    feed: str
    schema: DocumentSchema
    input: str = "document_dumps"

    night_column = "extract_date"

    def fetch(self, inputs: Inputs) -> DataFrame:
        return inputs.table(self.input).filter(col("feed") == self.feed).drop("feed")

    def check(self, raw_df: DataFrame) -> DataFrame:
        return conform_documents(rebalance_scan(raw_df, is_filtered=True), self.schema)


@dataclass(frozen=True)
class EventExport(LandedSource):
    """Events with free-form properties, read from an input with columns ``drop_date``, ``fetched_on`` and ``doc``."""

    input: str
    schema: DocumentSchema
    names: NameRules
    lag: int = 1

    night_column = "fetched_on"
    day_column = "drop_date"

    def fetch(self, inputs: Inputs) -> DataFrame:
        return inputs.table(self.input)

    def check(self, raw_df: DataFrame) -> DataFrame:
        return conform_events(rebalance_scan(raw_df), self.schema, self.names)


@dataclass(frozen=True)
class TypedExtract(LandedSource):
    """Documents that arrive already typed, with one delivery per ``extract_date``.

    Attributes:
        prepare: Reshapes the documents before staging. It must not drop rows; filter in a transform instead.
        keep_date: Whether ``extract_date`` is stored in the table.
    """

    input: str
    prepare: Callable[[DataFrame], DataFrame] | None = None
    keep_date: bool = True

    night_column = "extract_date"

    def fetch(self, inputs: Inputs) -> DataFrame:
        return inputs.table(self.input)

    def check(self, raw_df: DataFrame) -> DataFrame:
        return mark_all_valid(self.prepare(raw_df) if self.prepare else raw_df)

    def narrow(self, df: DataFrame, report: str | None) -> DataFrame:
        return df if self.keep_date else df.drop(self.night_column)
