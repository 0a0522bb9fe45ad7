"""Reshaping of nested, positional and mixed-schema feeds. Each operator runs in one pass without a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from nightloom.clock import ZONE
from nightloom.functions.sql import identifier, string
from nightloom.functions.times import local_time_to_epoch
from nightloom.schema import SchemaRoutes


@dataclass(frozen=True)
class EventType:
    """An event type in a positional log and the output columns it populates."""

    label: str
    fills: tuple[str, ...] = ()


@dataclass(frozen=True)
class EventLayout:
    """The layout of a positional log, where a column's meaning depends on the event type.

    Attributes:
        type_column: The column holding the event type code.
        types: The known event types, keyed by code.
        common: The columns shared by all event types.
        slots: Maps each remaining output column to its input column, in output order.
        filler: The placeholder text for columns that an event type does not populate.
    """

    type_column: str
    types: Mapping[int, EventType]
    common: tuple[str, ...]
    slots: Mapping[str, str]
    filler: str


def project(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select an ordered list of columns or aliased SQL expressions."""
    return rows.selectExpr(*fields)


def with_columns_once(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns from expensive SQL expressions, evaluating each only once per row.

    Predicate pushdown would inline a regular column's expression into every downstream filter that
    references it. Wrapping the expressions in a single-row generator prevents this.
    """
    fields = ", ".join(
        f"{string(name)}, {expression}" for name, expression in columns.items()
    )
    return (
        rows.selectExpr("*", f"inline(array(named_struct({fields})))")
        if columns
        else rows
    )


def flatten_repeated(
    rows: DataFrame,
    array_column: str,
    aliases: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Explode an array of structs into one row per element, repeating the parent columns.

    A null or empty array keeps its parent row, with null fields. ``aliases`` renames fields, and
    ``position`` names an output column for each element's 1-based index.
    """
    parent_columns = [
        identifier(column)
        for column in rows.columns
        if column.lower() != array_column.lower()
    ]
    exploded_df = rows.selectExpr(
        *parent_columns,
        f"posexplode_outer({identifier(array_column)}) AS (_index, _element)",
    )
    output_names = {
        field: (aliases or {}).get(field, field)
        for field in exploded_df.schema["_element"].dataType.names
    }
    field_exprs = [
        f"_element.{identifier(field)} AS {identifier(name)}"
        for field, name in output_names.items()
    ]
    position_exprs = [f"_index + 1 AS {identifier(position)}"] if position else []
    return exploded_df.selectExpr(*parent_columns, *position_exprs, *field_exprs)


def route(rows: DataFrame, routes: SchemaRoutes) -> dict[str, DataFrame]:
    """Split conformed documents into one DataFrame per route, each with its own schema.

    Documents that match no route are dropped.
    """
    route_columns = {name: routes.column(name) for name in routes.schemas}
    shared_columns = [
        identifier(column)
        for column in rows.columns
        if column not in route_columns.values()
    ]
    return {
        name: rows.filter(f"{identifier(routes.by)} = {string(name)}").selectExpr(
            *shared_columns, f"{identifier(column)} AS {identifier(routes.field)}"
        )
        for name, column in route_columns.items()
    }


def decode_events(
    log: DataFrame, layout: EventLayout, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode a positional log into named columns and an ``event_type`` label. Unknown types are dropped."""
    type_column = identifier(layout.type_column)
    when_clauses = " ".join(
        f"WHEN {code} THEN {string(event_type.label)}"
        for code, event_type in layout.types.items()
    )

    def build_column_expr(column: str, source_column: str) -> str:
        type_codes = [
            str(code)
            for code, event_type in layout.types.items()
            if column in event_type.fills
        ]
        is_populated = (
            f"{type_column} IN ({', '.join(type_codes)})" if type_codes else "false"
        )
        return f"if({is_populated}, {identifier(source_column)}, {string(layout.filler)}) AS {identifier(column)}"

    return log.filter(
        f"{type_column} IN ({', '.join(map(str, layout.types))})"
    ).selectExpr(
        *map(identifier, carry),
        f"CASE {type_column} {when_clauses} END AS event_type",
        type_column,
        *map(identifier, layout.common),
        *[
            build_column_expr(column, source_column)
            for column, source_column in layout.slots.items()
        ],
    )


def expand_payload(
    rows: DataFrame, payload_column: str, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Promote a payload struct's fields to top-level columns. ``defaults`` fills nulls in the envelope columns."""
    filled_columns = {
        name: coalesce(name, lit(value)) for name, value in (defaults or {}).items()
    }
    return (
        rows.withColumns(filled_columns)
        .select("*", f"{payload_column}.*")
        .drop(payload_column)
    )


def add_epochs(
    rows: DataFrame,
    time_columns: Sequence[str],
    zone: str = ZONE,
    default: int | None = 0,
) -> DataFrame:
    """Add ``<column>_epoch`` in milliseconds for each column of local times in ``zone``. Nulls become ``default``."""
    return rows.withColumns(
        {
            f"{column}_epoch": coalesce(
                local_time_to_epoch(col(column), zone), lit(default)
            )
            for column in time_columns
        }
    )


def flatten_groups(
    rows: DataFrame, groups: Sequence[str], separator: str = "_"
) -> DataFrame:
    """Flatten each struct in ``groups`` into columns named ``group_field``, in lowercase."""
    other_columns = [
        identifier(column) for column in rows.columns if column not in groups
    ]
    field_exprs = [
        f"{identifier(group)}.{identifier(field)} AS {identifier((group + separator + field).lower())}"
        for group in groups
        for field in rows.schema[group].dataType.names
    ]
    return rows.selectExpr(*other_columns, *field_exprs)
