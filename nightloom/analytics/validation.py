"""Validate a loaded table against its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from nightloom.functions.sql import identifier, string
from nightloom.operators.changes import CursorMarks, exceeds_marks
from nightloom.operators.merge import union_by_name

ERROR, WARNING = "error", "warning"

# Each check counts the keys that meet a failure condition. Differences behind the cursor are only warnings: they come
# from late commits and changes without a timestamp update, which no cursor can detect and only a full reload repairs.
_IS_MISSING = "table_rows = 0"
_IS_MISMATCHED = "source_rows > 0 AND table_rows > 0 AND NOT same_values"
CHECKS = (
    ("changed_keys_arrived", ERROR, f"is_changed AND {_IS_MISSING}"),
    ("changed_keys_match", ERROR, f"is_changed AND {_IS_MISMATCHED}"),
    ("no_unknown_keys", ERROR, "source_rows = 0"),
    ("no_rows_lost_or_doubled", ERROR, "same_values AND source_rows <> table_rows"),
    ("older_keys_arrived", WARNING, f"NOT is_changed AND {_IS_MISSING}"),
    ("older_keys_match", WARNING, f"NOT is_changed AND {_IS_MISMATCHED}"),
)


def compare_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str], marks: CursorMarks
) -> DataFrame:
    """Return ``source_rows``, ``table_rows``, ``same_values`` and ``is_changed`` (since ``marks``) per ``row_key``.

    Rows are reduced to a 64-bit fingerprint before the only shuffle, so wide tables are cheap to compare.
    """
    hash_inputs = [
        f"{identifier(column)}, {identifier(column)} IS NULL"
        for column in source.columns
    ]
    fingerprint = expr(f"xxhash64({', '.join(hash_inputs)}) AS fingerprint")
    key = expr(keys[0] if len(keys) == 1 else f"struct({', '.join(keys)})").alias(
        "row_key"
    )
    combined = union_by_name(
        source.select(
            key,
            fingerprint,
            lit(True).alias("in_source"),
            exceeds_marks(source, marks).alias("is_changed"),
        ),
        target.select(
            key,
            fingerprint,
            lit(False).alias("in_source"),
            lit(False).alias("is_changed"),
        ),
    )

    def build_min_max_expr(condition: str) -> str:
        return f"array(min(fingerprint) FILTER (WHERE {condition}), max(fingerprint) FILTER (WHERE {condition}))"

    return combined.groupBy("row_key").agg(
        expr("count_if(in_source) AS source_rows"),
        expr("count_if(NOT in_source) AS table_rows"),
        expr(
            f"{build_min_max_expr('in_source')} <=> {build_min_max_expr('NOT in_source')} AS same_values"
        ),
        expr("coalesce(bool_or(is_changed), false) AS is_changed"),
    )


def validate_table(
    source: DataFrame, target: DataFrame, keys: Sequence[str], marks: CursorMarks
) -> DataFrame:
    """Return one row per check, with its status, the number of failing keys and the smallest failing key.

    ``keys`` are the columns or SQL expressions of the source's primary key; a composite key is reported as a
    struct. ``marks`` are the high-water marks that the load started from.
    """
    check_exprs = [
        f"""named_struct(
            'check_name', {string(name)},
            'status', if(count_if({failure_condition}) = 0, 'passed', {string(severity)}),
            'failed_keys', count_if({failure_condition}),
            'first_failed_key', min(row_key) FILTER (WHERE {failure_condition}))"""
        for name, severity, failure_condition in CHECKS
    ]
    totals = compare_keys(source, target, keys, marks).selectExpr(
        f"array({', '.join(check_exprs)}) AS results",
        "count(*) AS checked_keys",
        "coalesce(sum(source_rows), 0) AS source_rows",
        "coalesce(sum(table_rows), 0) AS table_rows",
    )
    return totals.selectExpr(
        "inline(results)", "checked_keys", "source_rows", "table_rows"
    )
