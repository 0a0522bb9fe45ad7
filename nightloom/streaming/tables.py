"""Streaming queries that each maintain one feed's tables. Late data is always accepted, so none uses a watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightloom.operators.conform import conform_documents
from nightloom.operators.quality import get_invalid_rows, get_valid_rows
from nightloom.operators.reshape import route
from nightloom.plans.rules import Append, Compact, UpsertLatest
from nightloom.schema import DocumentSchema
from nightloom.session import run_in_parallel
from nightloom.sinks.table import Table
from nightloom.streaming.batches import (
    MicroBatch,
    start_foreach_batch,
    configure_trigger,
)


def stream_append(
    stream_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each row exactly once to a Parquet directory. Spark's file sink hides uncommitted files."""
    writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
    return configure_trigger(writer, checkpoint, interval).start(path)


def stream_upsert(
    extracts_df: DataFrame,
    strategy: UpsertLatest,
    replica: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert extracts into a replica. The result is independent of batch boundaries."""

    def process_batch(batch: MicroBatch) -> None:
        with batch.staged() as batch_df:
            batch.write_once(strategy, replica, batch_df)

    return start_foreach_batch(extracts_df, process_batch, checkpoint, interval)


def stream_compact(
    lines_df: DataFrame,
    schema: DocumentSchema,
    strategy: Compact,
    table: Table,
    quarantine: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the latest timestamp per key from a stream of JSON lines. Invalid lines are quarantined individually."""
    lineage_columns = [column for column in lines_df.columns if column != "doc"]

    def process_batch(batch: MicroBatch) -> None:
        with batch.staged() as validated_df:
            writes = [
                (strategy, table, get_valid_rows(validated_df)),
                (Append(), quarantine, get_invalid_rows(validated_df, lineage_columns)),
            ]
            run_in_parallel(table.spark, lambda write: batch.write_once(*write), writes)

    return start_foreach_batch(
        conform_documents(lines_df, schema), process_batch, checkpoint, interval
    )


def stream_append_by_route(
    lines_df: DataFrame,
    schema: DocumentSchema,
    table: Table,
    quarantine: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid JSON lines to ``<table>_<route>`` and invalid ones to the quarantine table.

    A failure between writes creates no duplicates, since each table tracks its own last committed batch ID.
    """
    lineage_columns = [column for column in lines_df.columns if column != "doc"]

    def process_batch(batch: MicroBatch) -> None:
        with batch.staged() as validated_df:
            writes = [
                (table.sibling(name), df)
                for name, df in route(
                    get_valid_rows(validated_df), schema.routes
                ).items()
            ]
            writes.append((quarantine, get_invalid_rows(validated_df, lineage_columns)))
            run_in_parallel(
                table.spark, lambda write: batch.write_once(Append(), *write), writes
            )

    return start_foreach_batch(
        conform_documents(lines_df, schema), process_batch, checkpoint, interval
    )
