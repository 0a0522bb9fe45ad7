"""Micro-batch processing with exactly-once writes to each table.

On restart, Spark replays the in-flight batch. To make writes idempotent, each table records its
last batch ID in the same commit as that batch's rows.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightloom.folders import materialize, read_text, staging_folder
from nightloom.plans.rules import Delta, WriteStrategy
from nightloom.session import bind_to_session
from nightloom.sinks.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Every action on ``rows`` re-reads and re-parses the source files."""

    rows: DataFrame
    stream: str
    number: int

    @contextmanager
    def staged(self) -> Iterator[DataFrame]:
        """Materialize the batch as temporary Parquet so it can be reused."""
        with staging_folder(self.rows.sparkSession, "batch") as staging_dir:
            yield materialize(self.rows, f"{staging_dir}/rows")

    def write_once(self, strategy: WriteStrategy, table: Table, df: DataFrame) -> None:
        """Write ``df`` to the table unless this batch has already been committed to it."""
        batch_id_key = f"stream {self.stream}"
        last_batch_id = table.mark(batch_id_key)
        if last_batch_id is None or last_batch_id < self.number:
            strategy.write(table, Delta(df, marks={batch_id_key: self.number}))


def configure_trigger(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint and trigger: every ``interval`` (e.g. ``'1 minute'``), or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` for each batch, resuming from the checkpoint if present.

    Each batch is rebound to the stream's original session. Spark's cloned session may hold startup configs, such as
    Java options, that cannot be copied to the session used to write partitioned tables.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(
                bind_to_session(spark, batch_df),
                _get_stream_id(spark, checkpoint),
                batch_id,
            )
        )

    return configure_trigger(
        stream_df.writeStream.foreachBatch(on_batch), checkpoint, interval
    ).start()


def _get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Read the query ID from the checkpoint. A new checkpoint resets batch IDs, but also gets a new query ID."""
    return json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
