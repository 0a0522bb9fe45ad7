"""Estimate join key sizes, salt hot keys, and prepare the right side of semi and anti joins.

A delta may be tiny or as large as its table. Its keys are broadcast only if their measured size is
small enough; otherwise they are deduplicated and Spark chooses the join strategy.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

BROADCAST_BYTES = 64 * 2**20

# A key is hot if it accounts for at least 1% of the rows and has enough rows to cause a straggler task.
_MAX_HOT_KEYS = 100
_MIN_HOT_ROWS = 10_000

SALT = "_salt"
# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8

_INTEGERS = ("tinyint", "smallint", "int", "bigint")
# Approximate broadcast size of one row of an id bitmap.
_BYTES_PER_WORD = 40


class KeyStats(NamedTuple):
    """Join key statistics: total estimated size (see :func:`key_size_sql`), hot key values and row count."""

    key_bytes: int
    hot: list
    row_count: int


def key_size_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression that estimates the broadcast size of a row's key in bytes."""
    return " + ".join(f"16 + coalesce(octet_length(string({key})), 0)" for key in keys)


def can_broadcast(key_bytes: int | None) -> bool:
    """Return whether the total key size (see :func:`key_size_sql`) is known and within the broadcast threshold."""
    return key_bytes is not None and key_bytes <= BROADCAST_BYTES


def select_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given columns or SQL expressions.

    Grouping on a single struct forces a downstream join to reshuffle the result. That shuffle is cheap,
    and adaptive query execution needs it to split skewed partitions on the other side of the join.
    """
    return (
        rows.selectExpr(f"struct({', '.join(columns)}) AS _key")
        .distinct()
        .select("_key.*")
    )


def aggregate_by(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key``, grouping on a struct like :func:`select_distinct` to allow skew join optimization."""
    return (
        rows.groupBy(struct(key).alias("_key"))
        .agg(*aggregates)
        .select("_key.*", "*")
        .drop("_key")
    )


def select_join_keys(
    rows: DataFrame, keys: Sequence[str], key_bytes: int | None
) -> DataFrame:
    """Select the join keys, broadcasting them if they are small enough and deduplicating them otherwise."""
    return (
        broadcast(rows.selectExpr(*keys))
        if can_broadcast(key_bytes)
        else select_distinct(rows, keys)
    )


def is_integer_id(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the key is a single integer column."""
    return len(keys) == 1 and dict(rows.dtypes).get(keys[0]) in _INTEGERS


def build_id_bitmap(rows: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a bitmap of an integer key's values as 64-bit words, and a join condition that tests membership.

    Sources assign ids in increasing order, so many share a word. Sparse ids still match exactly but save no space.
    """
    word_index = f"shiftright(bigint({key}), 6)"
    bit_index = f"int(bigint({key}) & 63)"
    bitmap = rows.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    return bitmap, expr(f"{word_index} = _word AND bit_get(_bits, {bit_index}) = 1")


def packed_size(rows: DataFrame, keys: Sequence[str]) -> int | None:
    """Estimate the broadcast size in bytes of a :func:`build_id_bitmap` bitmap, or return None for unsupported keys."""
    return (
        build_id_bitmap(rows, *keys)[0].count() * _BYTES_PER_WORD
        if is_integer_id(rows, keys)
        else None
    )


def compute_key_stats(rows: DataFrame, key: str) -> KeyStats:
    """Compute statistics in one pass over the key column. A top-k sketch detects hot keys without a shuffle."""
    (summary,) = rows.selectExpr(
        "count(*) AS row_count",
        f"sum({key_size_sql([key])}) AS key_bytes",
        f"approx_top_k({key}, {_MAX_HOT_KEYS}) AS top",
    ).collect()
    hot_threshold = max(summary.row_count / _MAX_HOT_KEYS, _MIN_HOT_ROWS)
    hot_keys = [
        value
        for value, count in summary.top
        if value is not None and count >= hot_threshold
    ]
    return KeyStats(summary.key_bytes or 0, hot_keys, summary.row_count)


def salt_join_sides(
    rows: DataFrame, right: DataFrame, key: str, hot_keys: Sequence, by: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides of a join. Joining on ``key`` and ``SALT`` gives the same rows without skew.

    Rows with a hot key are distributed across all partitions by a hash of ``by``, and the matching rows
    in ``right`` are replicated for every salt.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(
        col(key).isin(list(hot_keys)), _SALTS_PER_PARTITION * num_partitions
    ).otherwise(1)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return rows.withColumn(SALT, pmod(F.hash(by), num_salts)), right.withColumn(
        SALT, exploded_salts
    )


def semi_join(
    rows: DataFrame, right: DataFrame, key: str, key_bytes: int | None
) -> DataFrame:
    """Return the rows whose key exists in ``right``. Multiple matches do not duplicate a row."""
    return rows.join(
        select_join_keys(right, [f"{key} AS _shared"], key_bytes),
        expr(f"{key} = _shared"),
        "left_semi",
    )
