"""SparkSession defaults and helpers shared by all jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nightloom.schema import Schema, as_struct

T = TypeVar("T")
R = TypeVar("R")

# Without accurateBlockSkewedFactor, shuffles with thousands of partitions report only average sizes, hiding skew.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# These never affect results. The first splits skewed join partitions even at the cost of an extra shuffle. The second
# disables whole-stage codegen for wide rows, where the JVM would compile a huge new method for every cursor value.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.maxFields": "20",
}

DEFAULT_PARALLELISM = 8

# When many feeds share an input, a single feed may occupy as few as 1 in this many input splits.
_SPLITS_PER_NONEMPTY_SPLIT = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("nightloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_runtime_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``RUNTIME_DEFAULTS`` that are not already set on the session."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_scoped_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session with ``settings`` applied over the config of ``spark``, without affecting concurrent jobs.

    Callers that request the same settings share one session, so they must not modify it.
    """
    current_conf = spark.conf.getAll
    merged_conf = {**current_conf, **settings}
    return (
        spark
        if merged_conf == current_conf
        else _clone_session(spark, frozenset(merged_conf.items()))
    )


@lru_cache(maxsize=16)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.difference(session.conf.getAll.items()):
        session.conf.set(name, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark`` so it runs with that session's config. File scans keep their original splits.

    This works because a union uses the session of its first input, and Spark prunes empty inputs from the plan.
    """
    return (
        df
        if df.sparkSession is spark
        else create_local_df(spark, [], df.schema).union(df)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small number of metadata rows without starting Python workers."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rebalance_scan(df: DataFrame, is_filtered: bool = False) -> DataFrame:
    """Rebalance a file scan before expensive parsing if it has too few partitions to use all cores.

    Large inputs already have enough partitions and are not shuffled. ``is_filtered`` raises the
    threshold, since a filter may leave most partitions empty.
    """
    partition_threshold = df.sparkSession.sparkContext.defaultParallelism * (
        _SPLITS_PER_NONEMPTY_SPLIT if is_filtered else 1
    )
    return (
        df.hint("rebalance") if df.rdd.getNumPartitions() <= partition_threshold else df
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[R]:
    """Apply ``func`` to independent items in a thread pool and return the results in input order.

    The resulting Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
