"""Table partitioning schemes that let a merge rewrite only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from nightloom.clock import FULL_LOAD_FLOOR
from nightloom.functions.sql import identifier
from nightloom.functions.times import scale_epoch
from nightloom.task_sizes import get_shuffle_partitions

BUCKET_COLUMN = "_band"

# Default number of write tasks per table partition, even for small partitions.
_WRITERS_PER_PARTITION = 4

# With fewer shuffle partitions, many table partitions would hash to the same one, and a skew split
# would fragment all of them into small files.
_MIN_SHUFFLE_PARTITIONS = 200


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column and the SQL expression that computes its value."""

    column: str
    expression: str

    def gather(self, df: DataFrame, writers: int = _WRITERS_PER_PARTITION) -> DataFrame:
        """Rebalance rows by partition value so that tasks do not each write a small file to every partition.

        Large partitions are still split across multiple tasks.
        """
        salted_df = df.withColumns(
            {
                "_target": expr(self.expression),
                "_writer": spark_partition_id() % writers,
            }
        )
        count = max(get_shuffle_partitions(df.sparkSession), _MIN_SHUFFLE_PARTITIONS)
        return salted_df.hint("rebalance", count, "_target", "_writer").drop(
            "_target", "_writer"
        )

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``df``."""
        return {
            value
            for (value,) in df.selectExpr(f"string({self.expression})")
            .distinct()
            .collect()
        }


def partition_by_column(column: str) -> PartitionSpec:
    """Partition by the value of a column, such as a report date."""
    return PartitionSpec(column, identifier(column))


def partition_by_id_range(column: str, width: int, count: int = 1024) -> PartitionSpec:
    """Partition by ranges of an integer ID. A good ``width`` is the number of IDs the source issues in a few weeks.

    Source IDs increase monotonically, so older ranges are no longer rewritten once their rows stop
    changing. Bucket numbers wrap around after ``count``, which bounds the number of folders.
    """
    return PartitionSpec(
        BUCKET_COLUMN, f"pmod({identifier(column)} DIV {width}, {count})"
    )


@dataclass(frozen=True)
class TimeRangeBuckets:
    """Fixed-width buckets of an epoch time in ``unit``. Out-of-range times are clamped to the first or last bucket."""

    column: str
    unit: str = "ms"
    days: int = 7
    count: int = 4096

    @property
    def layout(self) -> PartitionSpec:
        time_column = identifier(self.column)
        min_bucket = self._first
        max_bucket = self._first + self.count - 1
        bucket_expr = f"least(greatest({time_column} DIV {self._span}, {min_bucket}), {max_bucket})"
        return PartitionSpec(
            BUCKET_COLUMN, f"CASE WHEN {time_column} IS NOT NULL THEN {bucket_expr} END"
        )

    def band_of(self, epoch_time: int) -> int:
        """Return the bucket number for an epoch time."""
        return min(
            max(epoch_time // self._span, self._first), self._first + self.count - 1
        )

    @property
    def _span(self) -> int:
        return scale_epoch(self.days * 86_400, self.unit)

    @property
    def _first(self) -> int:
        return scale_epoch(FULL_LOAD_FLOOR, self.unit) // self._span
