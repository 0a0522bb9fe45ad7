"""Helpers for comparing query results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

POOL = ThreadPoolExecutor(6)

EXPECTED_SCHEMAS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("columns.txt").read_text().splitlines()
)


@cache
def input_rows(folder: Path, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset. Scalars are treated as single-column rows, and NaNs compare equal."""
    if isinstance(rows, DataFrame):
        rows = zip(*[column.to_pylist() for column in rows.toArrow().columns])
    hashable_rows = [
        tuple(map(_hashable, row)) if isinstance(row, tuple) else (_hashable(row),)
        for row in rows
    ]
    return Counter(hashable_rows)


def _hashable(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return frozenset(
            (name.lower(), _hashable(field)) for name, field in value.items()
        )
    return tuple(map(_hashable, value)) if isinstance(value, list) else value


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, context: object = ""
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"{context} lacks {list(expected_counts - actual_counts)[:3]} and has {list(actual_counts - expected_counts)[:3]} too many"


@cache
def started(query: Query, spark: SparkSession, folder: Path) -> Future:
    """Submit a query to the thread pool, or return its cached future if it was already submitted."""
    return POOL.submit(
        lambda: validate_query_schema(
            query.__name__, query(spark, str(folder))
        ).toArrow()
    )


def validate_query_schema(name: str, df: DataFrame) -> DataFrame:
    """Assert that a query's schema matches ``columns.txt``, so that dropped columns are detected."""
    assert (
        ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        == EXPECTED_SCHEMAS[name]
    )
    return df


def run_query_on_folders(
    query: Query, spark: SparkSession, folders: Sequence[Path]
) -> list[tuple[Path, list[str], list[dict]]]:
    """Run a query on all folders concurrently and return ``(folder, columns, rows)`` for each."""
    futures = {folder: started(query, spark, folder) for folder in folders}
    return [
        (folder, future.result().column_names, future.result().to_pylist())
        for folder, future in futures.items()
    ]


def assert_matches_sql(
    query: Query, sql: str, spark: SparkSession, folders: Sequence[Path]
) -> None:
    for folder, columns, rows in run_query_on_folders(query, spark, folders):
        with duckdb.connect() as connection:
            for path in folder.glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            expected = connection.execute(sql)
            assert columns == [column[0] for column in expected.description]
            assert_rows_equal(
                [tuple(row.values()) for row in rows], expected.fetchall(), folder.name
            )


def assert_matches_model(
    query: Query,
    model: Callable[[Path], Iterable[dict]],
    spark: SparkSession,
    folders: Sequence[Path],
) -> None:
    """Assert that a query matches its reference model, whose rows must include every query column in lowercase."""
    for folder, columns, rows in run_query_on_folders(query, spark, folders):
        expected = [
            tuple(row[column.lower()] for column in columns) for row in model(folder)
        ]
        assert_rows_equal([tuple(row.values()) for row in rows], expected, folder.name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_last_write_plan(spark: SparkSession) -> str:
    """Return the physical plan of the latest file write, including any sort that Spark inserted."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
