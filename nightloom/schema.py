"""Schema definitions, written either as Spark DDL or as a list of fields with name, type and mode.

``NOT NULL`` in DDL and the mode ``REQUIRED`` in a field list both mean that a record missing the
field is invalid.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Schema = str | StructType

# Scalar type names supported in a field list.
FIELD_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}
FIELD_MODES = ("NULLABLE", "REQUIRED", "REPEATED")


@dataclass(frozen=True)
class SchemaRoutes:
    """Per-route schemas for the object ``field``, selected by the top-level discriminator field ``by``."""

    by: str
    field: str
    schemas: Mapping[str, Schema]

    def column(self, route: str) -> str:
        """Return the name of the column that holds ``field`` for the given route."""
        return f"{self.field}_{route}"


@dataclass(frozen=True)
class DocumentSchema:
    """The expected schema and parsing options for a JSON document.

    Attributes:
        fields: The declared fields. Undeclared fields are ignored.
        embedded: Top-level objects that arrive as JSON-encoded strings.
        blank_is_null: Dotted paths of fields where an empty string is treated as null.
        routes: A polymorphic field whose schema is selected by a discriminator.
    """

    fields: Schema = ""
    embedded: tuple[str, ...] = ()
    blank_is_null: tuple[str, ...] = ()
    routes: SchemaRoutes | None = None


def as_struct(schema: Schema) -> StructType:
    """Convert a schema to a StructType. Parsing DDL needs an active session, so declarations store it as a string."""
    return _parse_ddl(schema) if isinstance(schema, str) else schema


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl) if ddl.strip() else StructType()


def schema_from_fields(fields: Sequence[Mapping]) -> StructType:
    """Build a schema from ``{name, type, mode, fields}`` entries. Types and modes are case-insensitive."""
    return StructType([_build_struct_field(field) for field in fields])


def read_schema_file(path: str | Path) -> StructType:
    """Read a schema from a JSON file containing a field list."""
    return schema_from_fields(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_struct_field(field: Mapping) -> StructField:
    name = field["name"]
    type_name = field["type"].upper()
    mode = field.get("mode", "NULLABLE").upper()
    if mode not in FIELD_MODES:
        raise ValueError(f"field {name!r} has the unknown mode {mode!r}")
    if type_name == "RECORD":
        data_type = schema_from_fields(field["fields"])
    elif type_name in FIELD_TYPES:
        data_type = FIELD_TYPES[type_name]
    else:
        raise ValueError(f"field {name!r} has the unknown type {type_name!r}")
    if mode == "REPEATED":
        data_type = ArrayType(data_type)
    return StructField(name, data_type, nullable=mode != "REQUIRED")
