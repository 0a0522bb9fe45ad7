"""SQL expressions that parse fields and validate them against a declared schema."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from nightloom.functions.json_text import (
    is_marked,
    is_object,
    mark_scalars,
    marked_text,
    parse_as,
    parse_object,
)
from nightloom.functions.sql import identifier, string
from nightloom.functions.values import strict_cast
from nightloom.schema import DocumentSchema, as_struct

# Map column from a document's field names to their marked values. Null if the line is not exactly one JSON object.
PARSED_COLUMN = "_parsed"


def invalid_field_names(checks: Mapping[str, str]) -> str:
    """Return the sorted, comma-separated names of the fields that fail validation, or null if all pass."""
    names = "".join(
        f", if({checks[name]}, NULL, {string(name)})"
        for name in sorted(checks)
        if checks[name] != "true"
    )
    return f"regexp_substr(concat_ws(','{names}), '.+')"


class ParsedField(NamedTuple):
    """SQL expressions for a field's typed value and its validity check. An empty struct has no value."""

    value: str | None
    fits: str


def parse_scalar(raw: str, value: str, required: bool) -> ParsedField:
    """Pair a scalar with its validity check. ``value`` must evaluate to null when ``raw`` is invalid."""
    if required:
        return ParsedField(value, f"{value} IS NOT NULL")
    return ParsedField(
        value, "true" if value == raw else f"({raw} IS NULL OR {value} IS NOT NULL)"
    )


def _apply_nullability(raw: str, parsed: ParsedField, required: bool) -> ParsedField:
    return parsed._replace(fits=f"if({raw} IS NULL, {not required}, {parsed.fits})")


def _parse_struct(raw: str, fields: Mapping[str, ParsedField]) -> ParsedField:
    struct_args = ", ".join(
        f"{string(name)}, {parsed.value}"
        for name, parsed in fields.items()
        if parsed.value
    )
    is_valid = " AND ".join(
        [f"{raw} IS NOT NULL", *[parsed.fits for parsed in fields.values()]]
    )
    return ParsedField(
        (
            f"if({raw} IS NULL, NULL, named_struct({struct_args}))"
            if struct_args
            else None
        ),
        is_valid,
    )


def _string_leaf_type(data_type: DataType) -> str:
    """Return the SQL type with the same nesting and ``STRING`` at every leaf."""
    if isinstance(data_type, StructType):
        return f"STRUCT<{', '.join(f'{identifier(field.name)}: {_string_leaf_type(field.dataType)}' for field in data_type)}>"
    return (
        f"ARRAY<{_string_leaf_type(data_type.elementType)}>"
        if isinstance(data_type, ArrayType)
        else "STRING"
    )


class DocumentParser:
    """Builds the SQL expressions that extract and validate a schema's fields from a parsed document.

    Each top-level object or array is parsed separately into a tree with string leaves, so that a
    structural mismatch anywhere inside it invalidates only that field.

    Attributes:
        values: The value expression for each output column.
        fits: The validity check for each top-level field.
        payloads: Helper columns holding the members of embedded JSON documents.
        trees: Helper columns holding nested values with string leaves. They may depend on the payloads.
    """

    def __init__(
        self,
        schema: DocumentSchema,
        prefix: str = "",
        objects: Mapping[str, str] | None = None,
    ):
        self.schema = schema
        self.prefix = prefix
        self.objects = objects or {}
        self.payloads, self.trees = {}, {}
        parsed_fields = {
            field.name: self._top_level(field) for field in as_struct(schema.fields)
        }
        self.values = {
            name: parsed.value for name, parsed in parsed_fields.items() if parsed.value
        }
        self.fits = {name: parsed.fits for name, parsed in parsed_fields.items()}
        if routes := schema.routes:
            for route, fields in routes.schemas.items():
                raw = f"if({self.values[routes.by]} = {string(route)}, {PARSED_COLUMN}[{string(routes.field)}], NULL)"
                value, is_valid = self._member(
                    raw, StructField(routes.field, as_struct(fields)), routes.field
                )
                self.values[routes.column(route)] = value
                self.fits[routes.field] += f" AND {is_valid}"

    def _top_level(self, field: StructField) -> ParsedField:
        raw, members = f"{PARSED_COLUMN}[{string(field.name)}]", self.objects.get(
            field.name
        )
        if field.name in self.schema.embedded:
            members = f"{self.prefix}_payload{len(self.payloads)}"
            self.payloads[members] = (
                f"if({is_marked(raw)}, {parse_object(mark_scalars(marked_text(raw)))}, NULL)"
            )
        if not members:
            return self._member(raw, field, field.name)
        fields = {
            child.name: self._member(
                f"{members}[{string(child.name)}]", child, f"{field.name}.{child.name}"
            )
            for child in field.dataType
        }
        return _apply_nullability(
            raw, _parse_struct(members, fields), not field.nullable
        )

    def _member(self, raw: str, field: StructField, path: str) -> ParsedField:
        """Parse a field of any declared type from its raw string value."""
        if not isinstance(field.dataType, StructType | ArrayType):
            return self._node(raw, field.dataType, not field.nullable, path)
        if field.dataType == StructType():
            return _apply_nullability(
                raw, ParsedField(None, is_object(raw)), not field.nullable
            )
        tree_col = f"{self.prefix}_tree{len(self.trees)}"
        self.trees[tree_col] = parse_as(raw, _string_leaf_type(field.dataType))
        value, is_valid = self._node(f"{tree_col}.value", field.dataType, True, path)
        return _apply_nullability(
            raw,
            ParsedField(value, f"{tree_col}.fault IS NULL AND {is_valid}"),
            not field.nullable,
        )

    def _node(
        self, raw: str, data_type: DataType, required: bool, path: str
    ) -> ParsedField:
        """Recursively cast and validate a node in a tree with string leaves."""
        if isinstance(data_type, StructType):
            fields = {
                field.name: self._node(
                    f"{raw}.{identifier(field.name)}",
                    field.dataType,
                    not field.nullable,
                    f"{path}.{field.name}",
                )
                for field in data_type
            }
            return _apply_nullability(raw, _parse_struct(raw, fields), required)
        if isinstance(data_type, ArrayType):
            value, is_valid = self._node("_item", data_type.elementType, False, path)
            parsed = ParsedField(
                value and f"transform({raw}, _item -> {value})",
                f"forall({raw}, _item -> {is_valid})",
            )
            return _apply_nullability(raw, parsed, required)
        if path in self.schema.blank_is_null:
            raw = f"if({marked_text(raw)} = '', NULL, {raw})"
        return parse_scalar(raw, _cast_leaf(raw, data_type), required)


def _cast_leaf(raw: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"if({is_marked(raw)}, {marked_text(raw)}, if({raw} IN ('true', 'false'), {raw}, NULL))"
    return strict_cast(
        raw if isinstance(data_type, BooleanType) else marked_text(raw), data_type
    )
