"""Global sorting, ranking and top-N operators that never move a whole table into a single partition."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    spark_partition_id,
    xxhash64,
)

from nightloom.folders import new_checkpoint_path, materialize
from nightloom.operators.keys import SALT, compute_key_stats, salt_join_sides


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls first. Ties are broken by input partition ID to spread skewed keys across tasks."""
    return (
        df.withColumn("_split", spark_partition_id())
        .orderBy(*order_by, "_split")
        .drop("_split")
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[str], rank_column: str = "sort_rank"
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort strictly earlier, so ties share a rank.

    Rows are counted per sort key and the counts are range-partitioned. Each partition then computes a
    running total, offset by the total of the preceding partitions. The partitioned counts are materialized
    because Spark samples the range boundaries, so recomputing them could give different ones. Hot keys
    are salted by input partition ID, which spreads their rank join over as many tasks as read them.
    """
    keys = [f"_order_{index}" for index in range(len(order_by))]
    counts = df.select(*order_by).toDF(*keys).groupBy(*keys).count()
    partitioned = counts.repartitionByRange(*keys).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(
        partitioned, new_checkpoint_path(df.sparkSession, "ranks")
    )

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    totals = partitioned.groupBy("_range").agg(F.sum("count").alias("count"))
    # The unpartitioned window is safe: there is one total and one offset per shuffle partition, at any table size.
    offsets = totals.select(
        "_range", count_preceding_rows(Window.orderBy("_range")).alias("_offset")
    )
    rank_expr = (
        col("_offset")
        + count_preceding_rows(Window.partitionBy("_range").orderBy(*keys))
        + 1
    )
    ranks = partitioned.join(broadcast(offsets), "_range").select(
        *keys, rank_expr.alias(rank_column)
    )
    join_condition = reduce(
        operator.and_,
        (col(column).eqNullSafe(col(key)) for column, key in zip(order_by, keys)),
    )
    hashed_df = df.withColumn("_tie", xxhash64(*order_by))
    if hot_keys := compute_key_stats(hashed_df, "_tie").hot:
        hashed_df, ranks = salt_join_sides(
            hashed_df,
            ranks.withColumn("_tie", xxhash64(*keys)),
            "_tie",
            hot_keys,
            spark_partition_id(),
        )
        join_condition &= hashed_df[SALT] == ranks[SALT]
    return hashed_df.join(ranks, join_condition).select(rank_column, *df.columns)


def take_first(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    position_column: str = "row_no",
) -> DataFrame:
    """Return the first ``limit`` rows of a total order, numbered from 1. Each task keeps only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*order_by)).alias(position_column), "*"
        )
    )
