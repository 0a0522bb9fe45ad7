"""Quoting helpers for SQL expressions generated from schemas and layouts."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column or field name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Return an ``ARRAY<STRING>`` literal."""
    return f"CAST(array({', '.join(map(string, values))}) AS ARRAY<STRING>)"
