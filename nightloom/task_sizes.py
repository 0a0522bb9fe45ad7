"""Spark configs that keep tasks over wide rows small, regardless of table size.

Spark sizes tasks by compressed bytes, but sorts and joins decompressed rows, which are tens of times larger than in
Parquet. The configs that compensate for this are scoped to a separate session and do not affect results.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from nightloom.session import bind_to_session, get_scoped_session

# Maximum number of partitions one task writes to. Data spanning more is repartitioned first.
PARTITIONS_PER_TASK = 16

_ROWS_PER_SHUFFLE_PARTITION = 50_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_BYTE_LIMITS = {
    _MAX_PARTITION_BYTES_KEY: 8 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 64 * 2**20,
}


def create_small_task_session(spark: SparkSession, row_count: int = 0) -> SparkSession:
    """Return a session derived from ``spark`` and tuned for small tasks. Size limits already set lower are kept.

    Each task reads few enough files to keep a writer open for each file's partition, which avoids a sort.
    Spark does not split join partitions when all are oversized, so the partition count scales with ``row_count``.
    """
    settings = {
        name: min(_parse_byte_size(spark.conf.get(name)), max_bytes)
        for name, max_bytes in _BYTE_LIMITS.items()
    }
    settings["spark.sql.files.openCostInBytes"] = (
        settings[_MAX_PARTITION_BYTES_KEY] // PARTITIONS_PER_TASK
    )
    settings["spark.sql.maxConcurrentOutputFileWriters"] = PARTITIONS_PER_TASK + 1
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        get_shuffle_partitions(spark), row_count // _ROWS_PER_SHUFFLE_PARTITION
    )
    return get_scoped_session(
        spark, {name: str(value) for name, value in settings.items()}
    )


def with_small_task_session(df: DataFrame, row_count: int = 0) -> DataFrame:
    """Bind ``df`` to a :func:`create_small_task_session` session for downstream shuffles, joins, unions and writes."""
    return bind_to_session(create_small_task_session(df.sparkSession, row_count), df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
