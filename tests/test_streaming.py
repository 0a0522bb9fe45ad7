"""Tests that streaming output is unaffected by batch boundaries, restarts and replays. All data is synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from nightloom.catalogue.documents import CITY_VISITS, PAYMENTS
from nightloom.operators import changes
from nightloom.plans.rules import UpsertLatest
from nightloom.sinks.extracts import write_extract
from nightloom.sinks.layouts import partition_by_id_range
from nightloom.streaming.sources import stream_extracts
from nightloom.streaming.tables import (
    stream_append,
    stream_compact,
    stream_append_by_route,
    stream_upsert,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
VERSION_LOG_SCHEMA = "k BIGINT, extract_date DATE"
LINES_SCHEMA = "line_id BIGINT, doc STRING"


@pytest.fixture
def land(spark, frame, tmp_path):
    """Return a helper that writes each list of rows to its own file and streams one file per micro-batch."""

    def write_and_stream(ddl: str, *batches: list[tuple], name: str = "landing"):
        for rows in batches:
            write_extract(
                frame(ddl, *rows).coalesce(1), str(tmp_path / name), "json", append=True
            )
        return stream_extracts(
            spark, str(tmp_path / name), "json", ddl, files_per_batch=1
        )

    return write_and_stream


@pytest.fixture
def checkpoint(warehouse) -> str:
    return warehouse.checkpoint("stream")


def test_upsert_handles_split_and_late_arriving_extracts(land, table, checkpoint):
    stream = land(
        VERSION_LOG_SCHEMA,
        [(1, FIRST), (1, SECOND), (2, THIRD)],
        [(1, SECOND)],
        [(2, FIRST), (3, FIRST)],
    )
    query = stream_upsert(
        stream, UpsertLatest(("k",), "extract_date"), table, checkpoint
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_rows_equal(table.read(), [(1, SECOND), (1, SECOND), (2, THIRD), (3, FIRST)])


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    land, table, checkpoint, after_publishing
):
    def run_stream(*batches: list[tuple]) -> None:
        stream_upsert(
            land(VERSION_LOG_SCHEMA, *batches),
            UpsertLatest(("k",), "extract_date"),
            table,
            checkpoint,
        ).awaitTermination()

    run_stream([(1, FIRST)])
    with stopping(table.name, OSError("power cut"), after_publishing), pytest.raises(
        StreamingQueryException
    ):
        run_stream([(1, SECOND)])
    assert_rows_equal(table.read(), [(1, SECOND if after_publishing else FIRST)])
    run_stream([(2, THIRD)])
    assert_rows_equal(table.read(), [(1, SECOND), (2, THIRD)])


def test_writes_partitioned_table_when_batch_session_has_java_options(
    land, table, checkpoint
):
    stream = land(VERSION_LOG_SCHEMA, [(1, FIRST)])
    rule = UpsertLatest(("k",), "extract_date", layout=partition_by_id_range("k", 10))
    # A session builder can leave this key in the JVM SQLConf. Set it there directly, as ``spark.conf.set`` rejects it.
    java_options_key = "spark.executor.extraJavaOptions"
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_java_options(writer, on_batch):
        def process_batch(batch_df, batch_id):
            batch_df.sparkSession._jsparkSession.sessionState().conf().setConfString(
                java_options_key, "-Dcolour=blue"
            )
            on_batch(batch_df, batch_id)

        return original_foreach_batch(writer, process_batch)

    with patch.object(
        DataStreamWriter, "foreachBatch", foreach_batch_with_java_options
    ):
        stream_upsert(stream, rule, table, checkpoint).awaitTermination()
    assert_rows_equal(table.read(), [(1, FIRST)])


def test_stream_with_processing_time_trigger_keeps_running(land, table, checkpoint):
    rule = UpsertLatest(("k",), "extract_date")
    query = stream_upsert(
        land(VERSION_LOG_SCHEMA, [(1, FIRST)]),
        rule,
        table,
        checkpoint,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        land(VERSION_LOG_SCHEMA, [(1, SECOND)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(table.read(), [(1, SECOND)])


def test_failure_between_route_writes_does_not_duplicate_rows(
    land, table, warehouse, checkpoint
):
    docs = [
        '{"paymentMode":"1"}',
        '{"paymentMode":"2"}',
        '{"paymentMode":"3"}',
        '{"paymentMode":"10"}',
        '{"payment',
    ]
    stream = land(LINES_SCHEMA, list(enumerate(docs)))
    quarantine = warehouse.quarantine("payment")
    with stopping(table.sibling("2").name, OSError("power cut")), pytest.raises(
        StreamingQueryException
    ):
        stream_append_by_route(
            stream, PAYMENTS.source.schema, table, quarantine, checkpoint
        ).awaitTermination()
    assert table.sibling("1").exists() and not table.sibling("2").exists()
    stream_append_by_route(
        stream, PAYMENTS.source.schema, table, quarantine, checkpoint
    ).awaitTermination()
    outputs = [*[table.sibling(route) for route in "123"], quarantine]
    assert [[row.line_id for row in output.read().collect()] for output in outputs] == [
        [0],
        [1],
        [2],
        [4],
    ]


def test_compaction_handles_late_records_and_quarantines_invalid_ones(
    land, table, warehouse, checkpoint
):
    stream = land(
        LINES_SCHEMA,
        [(0, '{"cid":1,"lastChecked":8}'), (1, '{"lastChecked":9}')],
        [(2, '{"cid":1,"lastChecked":5}')],
    )
    quarantine = warehouse.quarantine("visits")
    stream_compact(
        stream,
        CITY_VISITS.source.schema,
        CITY_VISITS.rule,
        table,
        quarantine,
        checkpoint,
    ).awaitTermination()
    assert_rows_equal(table.read(), [(1, None, None, None, 8)])
    assert_rows_equal(quarantine.read().select("line_id", "bad_fields"), [(1, "cid")])


def test_append_is_idempotent_on_replay(spark, land, checkpoint, tmp_path):
    path = str(tmp_path / "appended")
    stream_append(
        land(VERSION_LOG_SCHEMA, [(1, FIRST), (1, FIRST)]),
        path,
        ["extract_date"],
        checkpoint,
    ).awaitTermination()
    for commit in Path(checkpoint, "commits").iterdir():
        commit.unlink()
    stream_append(
        land(VERSION_LOG_SCHEMA, [(2, SECOND)]), path, ["extract_date"], checkpoint
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(path), [(1, FIRST), (1, FIRST), (2, SECOND)])
