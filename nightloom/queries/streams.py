"""Queries that run the streaming jobs over the raw inputs.

Each writes the first half of its input dates to a landing directory, streams the files and stops.
It then writes the rest and resumes from its checkpoint.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from nightloom.analytics.commerce import normalize_gateway_responses
from nightloom.catalogue.documents import CITY_VISITS, GATEWAYS, PAYMENTS
from nightloom.catalogue.orders import (
    BOM_SCHEMA,
    KEYS,
    LINE_SCHEMA,
    ORDER_FEEDS,
    ORDER_HEADERS,
    ORDER_LINES,
    REPLICA_WIDE_ORDER_LINES,
)
from nightloom.catalogue.reports import MAIL_EVENT_LAYOUT
from nightloom.operators.merge import union_by_name
from nightloom.operators.reshape import decode_events
from nightloom.operators.versions import EXTRACT_DATE, list_distinct_dates
from nightloom.plans.feed import Feed
from nightloom.plans.rules import UpsertLatest
from nightloom.queries.common import (
    LAST_NIGHT,
    TONIGHT,
    TWO_NIGHTS_AGO,
    WIDE_SUMMARY,
    create_warehouse,
    get_order_state,
    pick,
    sql_state,
)
from nightloom.queries.filters import DECODE_EVENT_LOG_SQL
from nightloom.queries.merges import sql_refreshed_view
from nightloom.schema import Schema
from nightloom.session import run_in_parallel
from nightloom.sinks.extracts import write_extract
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.inputs import Inputs
from nightloom.streaming import tables
from nightloom.streaming.sources import stream_extracts
from nightloom.streaming.view import MANIFEST_SCHEMA, ViewStream, build_extract_manifest


def _build_split_conditions(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    dates = list_distinct_dates(df, date_col)
    is_first_half = col(date_col) < lit(dates[len(dates) // 2] if dates else TONIGHT)
    return is_first_half, ~is_first_half


def _stream_in_two_batches(
    df: DataFrame,
    date_col: str,
    file_format: str,
    schema: Schema,
    warehouse: Warehouse,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    landing_dir = warehouse.new_landing("stream")
    for batch_filter in _build_split_conditions(df, date_col):
        write_extract(df.filter(batch_filter), landing_dir, file_format, append=True)
        stream = stream_extracts(warehouse.spark, landing_dir, file_format, schema)
        start_query(stream, warehouse.checkpoint("stream")).awaitTermination()


def _stream_to_replica(
    feed: Feed, file_format: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    extracts = Inputs(spark, data_dir).table(feed.name)
    replicas = create_warehouse(spark)
    replica = feed.table(replicas)
    rule = UpsertLatest(feed.rule.keys, EXTRACT_DATE, layout=feed.rule.layout)

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return tables.stream_upsert(stream, rule, replica, checkpoint)

    _stream_in_two_batches(
        extracts, EXTRACT_DATE, file_format, feed.source.schema, replicas, start_query
    )
    return replica.read()


def stream_upsert_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of all extracts into the order line replica."""
    return _stream_to_replica(ORDER_LINES, "parquet", spark, data_dir)


STREAM_UPSERT_REPLICA_SQL = f"SELECT * FROM {sql_state('order_lines')}"


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of gzipped CSV extracts into the order header replica."""
    return _stream_to_replica(ORDER_HEADERS, "csv", spark, data_dir)


STREAM_UPSERT_SQL = f"SELECT * FROM {sql_state('order_headers')}"


def _create_wide_stream(spark: SparkSession) -> ViewStream:
    layouts = {feed.name: feed.rule.layout for feed in ORDER_FEEDS}
    return ViewStream(REPLICA_WIDE_ORDER_LINES, create_warehouse(spark), KEYS, layouts)


def _stream_wide_table(
    job: ViewStream, inputs: Inputs, batch_filters: Iterable[Column]
) -> DataFrame:
    view, replicas = job.view, job.replicas
    schemas = {
        view.lines: LINE_SCHEMA,
        view.details: BOM_SCHEMA,
        "receipts": MANIFEST_SCHEMA,
    }
    landing_dirs = {name: replicas.new_landing(name) for name in schemas}
    extracts = {name: inputs.wide_table(name) for name in (view.lines, view.details)}
    extracts["receipts"] = build_extract_manifest(extracts)

    def stage_and_stream(name: str, batch_filter: Column) -> DataFrame:
        write_extract(
            extracts[name].filter(batch_filter),
            landing_dirs[name],
            "parquet",
            append=True,
        )
        return stream_extracts(
            inputs.spark, landing_dirs[name], "parquet", schemas[name]
        )

    for batch_filter in batch_filters:
        lines, boms, manifest = run_in_parallel(
            inputs.spark, partial(stage_and_stream, batch_filter=batch_filter), schemas
        )
        job.start(
            lines, boms, replicas.checkpoint(view.name), receipts=manifest
        ).awaitTermination()
    if not replicas.table(view.name).exists():
        job.finish()
    return replicas.table(view.name).read()


def stream_wide_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide replica from scratch by streaming order lines and BOMs, one cycle per extract date."""
    inputs = Inputs(spark, data_dir)
    dates = union_by_name(
        inputs.table("order_lines").select(EXTRACT_DATE),
        inputs.table("order_boms").select(EXTRACT_DATE),
    )
    return _stream_wide_table(
        _create_wide_stream(spark), inputs, _build_split_conditions(dates, EXTRACT_DATE)
    ).select(*WIDE_SUMMARY)


def stream_join_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the wide replica as of two nights ago, stream every later extract and return all 79 columns."""
    inputs = Inputs(spark, data_dir)
    job = _create_wide_stream(spark)
    extract_date = col(EXTRACT_DATE)
    job.seed(
        *[
            get_order_state(inputs, name, TWO_NIGHTS_AGO)
            for name in ("order_lines", "order_boms")
        ],
        TWO_NIGHTS_AGO,
    )
    return _stream_wide_table(
        job, inputs, [extract_date == lit(LAST_NIGHT), extract_date > lit(LAST_NIGHT)]
    )


STREAM_JOIN_VIEW_SQL = f"""
    SELECT * EXCLUDE (cancellationrequestedat) FROM {sql_refreshed_view(TWO_NIGHTS_AGO, LAST_NIGHT, None)}
"""


def stream_mail_decode_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the mail log stream and append it exactly once to a table partitioned by day."""
    mail_log = Inputs(spark, data_dir).table("mail_log")
    warehouse = create_warehouse(spark)
    path = f"{warehouse.root}/mail_events"

    def decode(df: DataFrame) -> DataFrame:
        return decode_events(df, MAIL_EVENT_LAYOUT, carry=["drop_date"])

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return tables.stream_append(decode(stream), path, ["drop_date"], checkpoint)

    _stream_in_two_batches(
        mail_log, "drop_date", "parquet", mail_log.schema, warehouse, start_query
    )
    schema = decode(mail_log).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


STREAM_MAIL_DECODE_APPEND_SQL = DECODE_EVENT_LOG_SQL


def stream_city_visit_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stream of visit documents to the latest check time for each city visit."""
    feed = CITY_VISITS
    warehouse = create_warehouse(spark)
    lines = feed.source.fetch(Inputs(spark, data_dir))
    visits = feed.table(warehouse)
    quarantine = warehouse.quarantine(feed.name)

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return tables.stream_compact(
            stream, feed.source.schema, feed.rule, visits, quarantine, checkpoint
        )

    _stream_in_two_batches(
        lines, EXTRACT_DATE, "json", lines.schema, warehouse, start_query
    )
    return pick(visits.read(), "cid cityid cityname enteredat lastchecked")


def stream_payment_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each streamed payment response to one of three gateway tables or quarantine, and report its route."""
    feed = PAYMENTS
    warehouse = create_warehouse(spark)
    lines = feed.source.fetch(Inputs(spark, data_dir))
    quarantine = warehouse.quarantine(feed.name)

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return tables.stream_append_by_route(
            stream, feed.source.schema, feed.table(warehouse), quarantine, checkpoint
        )

    _stream_in_two_batches(
        lines, EXTRACT_DATE, "json", lines.schema, warehouse, start_query
    )
    routed = normalize_gateway_responses(
        {
            route: feed.table(warehouse).sibling(route).read()
            for route in GATEWAYS.schemas
        }
    )
    return union_by_name(
        routed,
        quarantine.read().selectExpr("line_id", "'quarantine' AS route"),
        fill_missing=True,
    )
