"""Data quality checks: valid and invalid records, error budgets and replica health.

Every reader returns *checked* rows: the typed columns plus three error columns describing any validation failure.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from nightloom.functions.sql import string
from nightloom.operators.merge import union_by_name

REASON = "_reason"
BAD_FIELDS = "_bad_fields"
RAW = "_raw"
ERROR_COLUMNS = (REASON, BAD_FIELDS, RAW)

NOT_JSON = "not_json"
SCHEMA_MISMATCH = "misfit"
UNREADABLE = "unreadable"
# Not an error: marks the placeholder row for an empty file, which still counts as a delivery.
NO_RECORDS = "no_records"

IS_VALID = f"{REASON} IS NULL"
IS_INVALID = f"{REASON} <> '{NO_RECORDS}'"


class LoadRefused(Exception):
    """Raised when a delivery fails validation. The target table is left unchanged."""


def mark_all_valid(df: DataFrame) -> DataFrame:
    """Add null error columns to rows that need no validation."""
    return df.selectExpr(
        "*", *[f"string(NULL) AS {column}" for column in ERROR_COLUMNS]
    )


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the records that match their schema, without the error columns."""
    return checked_df.filter(IS_VALID).drop(*ERROR_COLUMNS)


def get_invalid_rows(checked_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the invalid records with the ``carry`` columns, ``reason``, ``bad_fields`` and the ``raw`` text."""
    return checked_df.filter(IS_INVALID).selectExpr(
        *carry, f"{REASON} AS reason", f"{BAD_FIELDS} AS bad_fields", f"{RAW} AS raw"
    )


def record_counts() -> list[Column]:
    """Return the ``good_count`` and ``bad_count`` aggregate expressions for checked rows."""
    return [
        expr(f"count_if({IS_VALID}) AS good_count"),
        expr(f"count_if({IS_INVALID}) AS bad_count"),
    ]


def check_error_budget(bad_count: int, budget: int) -> None:
    """Raise ``LoadRefused`` if the number of invalid records exceeds the error budget."""
    if bad_count > budget:
        raise LoadRefused(f"{bad_count} bad records, but only {budget} may be skipped")


def enforce_error_budget(
    checked_df: DataFrame, budget: int, carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into valid and invalid DataFrames, raising if more than ``budget`` are invalid."""
    invalid_df = get_invalid_rows(checked_df, carry)
    check_error_budget(invalid_df.count(), budget)
    return get_valid_rows(checked_df), invalid_df


def require_rows(df: DataFrame) -> DataFrame:
    """Return the extract unchanged, or raise ``LoadRefused`` if it is empty."""
    if df.isEmpty():
        raise LoadRefused("the extract is empty")
    return df


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_by_name(
        *[
            df.selectExpr(f"{string(name)} AS table_name", "count(*) AS row_count")
            for name, df in tables.items()
        ]
    )


def check_replica_health(
    batch_counts: DataFrame, replica_counts: DataFrame | None
) -> DataFrame:
    """Compare batch and replica row counts from :func:`count_table_rows`.

    A replica is fresher than its batch table and the source never deletes, so it is ``GOOD`` with
    at least as many rows, ``BAD`` with fewer, and ``MISSING`` if it has no count.
    """
    null_bigint = "CAST(NULL AS BIGINT)"
    count_dfs = [
        batch_counts.selectExpr(
            "table_name", "row_count AS batch_rows", f"{null_bigint} AS replica_rows"
        )
    ]
    if replica_counts is not None:
        count_dfs.append(
            replica_counts.selectExpr(
                "table_name",
                f"{null_bigint} AS batch_rows",
                "row_count AS replica_rows",
            )
        )
    table_counts = union_by_name(*count_dfs).groupBy("table_name")
    table_counts = table_counts.agg(
        F.max("batch_rows").alias("batch_rows"),
        F.max("replica_rows").alias("replica_rows"),
    )
    return table_counts.filter("batch_rows IS NOT NULL").selectExpr(
        "*",
        """CASE WHEN replica_rows IS NULL THEN 'MISSING'
                WHEN replica_rows >= batch_rows THEN 'GOOD'
                ELSE 'BAD' END AS health""",
    )
