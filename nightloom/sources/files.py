"""Sources for raw report files: compressed or plain CSV, and JSON responses from web APIs."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from nightloom.functions.sql import identifier, string
from nightloom.functions.times import day_from_label, month_label
from nightloom.operators.conform import conform_cells
from nightloom.operators.envelopes import conform_envelopes
from nightloom.schema import DocumentSchema, Schema, as_struct
from nightloom.session import rebalance_scan
from nightloom.sources.base import LandedSource
from nightloom.sources.inputs import Inputs
from nightloom.sources.unpack import CELLS, FAULT, CsvFormat, unpack_records

LOAD_DATE_COLUMN = "load_date"
DIMENSION_COLUMN = "dimension_name"

# Regex for each placeholder in a file name template.
FILE_NAME_PART_PATTERNS = {
    "day": "[0-9]{8}",
    "month": "[0-9]{4}(?:0[1-9]|1[0-2])",
    "shard": "[0-9]+",
    "app": "[^_]+",
    "dimension": ".+",
}


@dataclass(frozen=True, kw_only=True)
class FetchedFiles(LandedSource):
    """One feed's files, read from an input with columns ``feed``, ``fetched_on``, ``file_name`` and ``content``.

    Attributes:
        names: File name template such as ``data_{day}_{shard}.zip``. Files that do not match are ignored.
            ``{day}`` becomes the column ``load_date``, ``{dimension}`` becomes ``dimension_name``,
            and ``{report}`` is one of ``reports`` and becomes ``report_column``.
        reports: Field names of each report, in file order, for a feed with multiple reports.
        months: Lookback window in months, including the current one, for templates with ``{month}``.
            Each run re-reads these months to pick up restated figures.
    """

    feed: str
    names: str
    reports: Mapping[str, Sequence[str]] = field(default_factory=dict)
    report_column: str | None = None
    lag: int = 0
    months: int = 2
    input: str = "landed_files"

    night_column = "fetched_on"

    @property
    def day_column(self) -> str | None:
        return LOAD_DATE_COLUMN if "{day}" in self.names else None

    @property
    def report_names(self) -> Sequence[str | None]:
        return list(self.reports) or [None]

    def fetch(self, inputs: Inputs) -> DataFrame:
        return self.recognise(inputs.table(self.input))

    def recognise(
        self,
        files_df: DataFrame,
        carry: Sequence[str] = (),
        include_all_months: bool = False,
    ) -> DataFrame:
        """Filter to this feed's files and parse their names into metadata columns."""
        part_patterns = {
            **FILE_NAME_PART_PATTERNS,
            "report": "|".join(map(re.escape, self.reports)),
        }
        tokens = [
            (literal, part) for literal, part, _, _ in Formatter().parse(self.names)
        ]
        body = "".join(
            re.escape(literal) + (f"({part_patterns[part]})" if part else "")
            for literal, part in tokens
        )
        pattern = rf"\A{body}\z"
        parts = {
            part: regexp_extract("file_name", pattern, group)
            for group, (_, part) in enumerate(tokens, start=1)
            if part
        }
        files_df = files_df.filter(
            f"feed = {string(self.feed)} AND file_name RLIKE {string(pattern)}"
        )
        metadata_columns = []
        if "month" in parts and not include_all_months:
            lookback_months = [
                month_label(col(self.night_column), lag) for lag in range(self.months)
            ]
            files_df = files_df.filter(parts["month"].isin(lookback_months))
        if "report" in parts:
            metadata_columns.append(parts["report"].alias(self.report_column))
        if "dimension" in parts:
            metadata_columns.append(parts["dimension"].alias(DIMENSION_COLUMN))
        if "day" in parts:
            load_date = day_from_label(parts["day"])
            files_df = files_df.filter(load_date.isNotNull())
            metadata_columns.append(load_date.alias(LOAD_DATE_COLUMN))
        return files_df.select(
            self.night_column, *metadata_columns, *carry, "file_name", "content"
        )

    def narrow(self, df: DataFrame, report: str | None) -> DataFrame:
        excluded = {name for fields in self.reports.values() for name in fields} - set(
            self.reports.get(report, ())
        )
        return df.drop("file_name", *excluded)


@dataclass(frozen=True, kw_only=True)
class CsvFiles(FetchedFiles):
    """CSV files whose fields are mapped by position. Empty and missing fields are null; extra fields are dropped.

    Attributes:
        schema: All fields and their types, in file order unless ``reports`` defines an order per report.
        overview_lacks: A field that is absent from files with the ``overview`` dimension.
    """

    schema: Schema
    format: CsvFormat = CsvFormat()
    overview_lacks: str | None = None

    def check(self, raw_df: DataFrame) -> DataFrame:
        field_exprs = {name: self._cell(name) for name in as_struct(self.schema).names}
        passthrough_columns = [
            column for column in raw_df.columns if column != "content"
        ]
        records_df = unpack_records(
            rebalance_scan(raw_df, is_filtered=True), self.format
        )
        return conform_cells(
            records_df, self.schema, field_exprs, carry=passthrough_columns, fault=FAULT
        )

    def _cell(self, name: str) -> str:
        """Build the SQL for a field's raw value. Its position may depend on the file's report and dimension."""
        positions = {
            report: self._position(name, fields)
            for report, fields in self.reports.items()
        }
        if positions:
            cases = " ".join(
                f"WHEN {string(report)} THEN {position}"
                for report, position in positions.items()
            )
            position = f"CASE {identifier(self.report_column)} {cases} END"
        else:
            position = self._position(name, as_struct(self.schema).names)
        return f"if(get({CELLS}, {position}) = '', NULL, get({CELLS}, {position}))"

    def _position(self, name: str, fields: Sequence[str]) -> str:
        def find_index(field_names: Sequence[str]) -> int:
            return field_names.index(name) if name in field_names else -1

        if not self.overview_lacks:
            return str(find_index(fields))
        overview_index = find_index(
            [field_name for field_name in fields if field_name != self.overview_lacks]
        )
        return f"if(lower(trim({DIMENSION_COLUMN})) = 'overview', {overview_index}, {find_index(fields)})"


@dataclass(frozen=True, kw_only=True)
class ApiResponses(FetchedFiles):
    """Files that each hold one JSON response, with records at ``path``: an array, or an object if ``keyed``."""

    schema: DocumentSchema
    path: str
    keyed: bool = False

    def check(self, raw_df: DataFrame) -> DataFrame:
        text = expr("try_validate_utf8(CAST(content AS STRING))")
        responses_df = rebalance_scan(raw_df, is_filtered=True).withColumn("doc", text)
        return conform_envelopes(
            responses_df.drop("content"), self.path, self.schema, keyed=self.keyed
        )
