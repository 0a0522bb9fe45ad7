"""Apply a declared schema to JSON documents or flat records, and flag records that fail validation.

The schema is compiled to Spark expressions, so conforming takes one pass in the JVM without a
shuffle. Missing fields become null, undeclared fields are dropped, and invalid input never raises.
The output uses the validated row format described in :mod:`nightloom.operators.quality`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from nightloom.functions.json_text import mark_scalars, parse_object
from nightloom.functions.readings import (
    PARSED_COLUMN,
    DocumentParser,
    invalid_field_names,
    parse_scalar,
)
from nightloom.functions.sql import identifier, string_array
from nightloom.functions.values import lenient_cast, strict_cast
from nightloom.operators.quality import (
    BAD_FIELDS,
    SCHEMA_MISMATCH,
    NOT_JSON,
    RAW,
    REASON,
)
from nightloom.operators.reshape import with_columns_once
from nightloom.schema import DocumentSchema, Schema, as_struct

_NOT_JSON_REASON_SQL = f"if({PARSED_COLUMN} IS NULL, '{NOT_JSON}', NULL)"


def parse_lines(lines: DataFrame, text: str = "doc") -> DataFrame:
    """Add a column with each line's parsed JSON document."""
    return with_columns_once(
        lines, {PARSED_COLUMN: parse_object(mark_scalars(identifier(text)))}
    )


def conform_documents(
    lines: DataFrame, schema: DocumentSchema, text: str = "doc"
) -> DataFrame:
    """Replace the JSON text column with the schema's fields. Other columns pass through."""
    passthrough_columns = [column for column in lines.columns if column != text]
    return conform_parsed(
        parse_lines(lines, text), schema, passthrough_columns, raw=identifier(text)
    )


def conform_parsed(
    parsed: DataFrame,
    schema: DocumentSchema,
    carry: Sequence[str],
    raw: str,
    objects: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply a schema to already parsed documents.

    Args:
        carry: Columns to pass through.
        raw: A SQL expression for the raw text to report for an invalid document.
        objects: Maps each previously cleaned top-level object to the column that holds its members.
    """
    parser = DocumentParser(schema, objects=objects)
    prepared = with_columns_once(
        with_columns_once(parsed, parser.payloads), parser.trees
    )
    return _build_validated_rows(
        prepared,
        carry,
        parser.values,
        _NOT_JSON_REASON_SQL,
        invalid_field_names(parser.fits),
        raw,
    )


def validate_documents(
    lines: DataFrame,
    schemas: Mapping[str, DocumentSchema],
    feed_column: str = "feed",
    text: str = "doc",
) -> DataFrame:
    """Validate lines from multiple feeds in one pass, each against its feed's schema, without loading them.

    Lines from a feed without a schema only need to be valid JSON.
    """
    payloads = {}
    trees = {}
    bad_fields_sql = "string(NULL)"
    for feed_index, (feed, schema) in enumerate(schemas.items()):
        parser = DocumentParser(schema, prefix=f"_feed{feed_index}")
        matches_feed = f"_feed = {feed_index}"
        payloads |= {
            name: f"if({matches_feed}, {value}, NULL)"
            for name, value in parser.payloads.items()
        }
        trees |= {
            name: f"if({matches_feed}, {value}, NULL)"
            for name, value in parser.trees.items()
        }
        bad_fields_sql = (
            f"if({matches_feed}, {invalid_field_names(parser.fits)}, {bad_fields_sql})"
        )
    indexed_lines = lines.withColumn(
        "_feed",
        expr(f"array_position({string_array(schemas)}, {identifier(feed_column)}) - 1"),
    )
    prepared = with_columns_once(
        with_columns_once(parse_lines(indexed_lines, text), payloads), trees
    )
    passthrough_columns = [column for column in lines.columns if column != text]
    return _build_validated_rows(
        prepared,
        passthrough_columns,
        {},
        _NOT_JSON_REASON_SQL,
        bad_fields_sql,
        identifier(text),
    )


def conform_cells(
    records: DataFrame,
    schema: Schema,
    cells: Mapping[str, str] | None = None,
    *,
    carry: Sequence[str] = (),
    fault: str = "string(NULL)",
    cast: Callable[[str, DataType], str] = strict_cast,
) -> DataFrame:
    """Cast the cells of flat records to their declared types.

    Args:
        cells: The source SQL expression for each field. Defaults to the column with the same name.
        carry: Columns to pass through.
        fault: A SQL expression for any error already detected in a record.
        cast: Builds the SQL that casts a cell to its declared type.
    """
    fields = as_struct(schema).fields
    cells = cells or {field.name: identifier(field.name) for field in fields}
    parsed_fields = {
        field.name: parse_scalar(
            cells[field.name],
            cast(cells[field.name], field.dataType),
            not field.nullable,
        )
        for field in fields
    }
    bad_fields_sql = invalid_field_names(
        {name: parsed.fits for name, parsed in parsed_fields.items()}
    )
    raw_sql = (
        f"string(array({', '.join(f'string({cell})' for cell in cells.values())}))"
    )
    values = {name: parsed.value for name, parsed in parsed_fields.items()}
    return _build_validated_rows(
        records,
        carry,
        values,
        fault,
        bad_fields_sql,
        raw=f"if({bad_fields_sql} IS NULL, NULL, {raw_sql})",
    )


def conform_columns(rows: DataFrame, schema: Schema) -> DataFrame:
    """Apply a schema to columns that are already typed, or that Spark serialized to text from typed columns."""
    source_types = {identifier(field.name): field.dataType for field in rows.schema}

    def cast_if_needed(cell: str, data_type: DataType) -> str:
        return (
            cell
            if source_types.get(cell) == data_type
            else lenient_cast(cell, data_type)
        )

    return conform_cells(rows, schema, cast=cast_if_needed)


def _build_validated_rows(
    records: DataFrame,
    carry: Sequence[str],
    values: Mapping[str, str],
    fault: str,
    bad_fields_sql: str,
    raw: str,
) -> DataFrame:
    # The identity lambda excludes this projection from whole-stage codegen, so it compiles to many small methods.
    # Otherwise it would be one method too large for the JVM to JIT-compile, and would run several times slower.
    unfused_error_sql = f"transform(array({fault}), _same -> _same)[0]"
    typed_rows = records.selectExpr(
        *map(identifier, carry),
        *[f"{value} AS {identifier(name)}" for name, value in values.items()],
        f"{unfused_error_sql} AS {REASON}",
        f"if({fault} IS NULL, {bad_fields_sql}, NULL) AS {BAD_FIELDS}",
        f"{raw} AS {RAW}",
    )
    reason_sql = (
        f"coalesce({REASON}, if({BAD_FIELDS} IS NULL, NULL, '{SCHEMA_MISMATCH}'))"
    )
    return typed_rows.withColumns(
        {REASON: expr(reason_sql), RAW: expr(f"if({reason_sql} IS NULL, NULL, {RAW})")}
    )
