"""Queries that run each sink and write mode in isolation, then read back the written data."""

from pyspark.sql import DataFrame, SparkSession

from nightloom.catalogue.orders import BOM_SCHEMA, ORDER_BOMS
from nightloom.folders import new_checkpoint_path
from nightloom.operators.versions import list_distinct_dates, get_state_as_of
from nightloom.plans import refresh
from nightloom.queries.common import (
    CURSOR_MS,
    LAST_NIGHT,
    TONIGHT,
    split_base_and_delta,
    create_warehouse,
    sql_state,
    sql_upsert,
)
from nightloom.sinks.extracts import write_extract
from nightloom.sinks.layouts import partition_by_column
from nightloom.sources.extracts import read_extract
from nightloom.sources.inputs import Inputs


def sink_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all bills of materials, including their long free-text fields, through gzipped CSV."""
    path = new_checkpoint_path(spark, "extract")
    write_extract(Inputs(spark, data_dir).table("order_boms"), path, "csv")
    return read_extract(spark.read, path, "csv", BOM_SCHEMA)


SINK_CSV_GZIP_SQL = "SELECT * FROM order_boms"


def sink_ndjson_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all deal dumps, including their nested offers, through gzipped JSON Lines."""
    deals = Inputs(spark, data_dir).table("deal_dumps")
    path = new_checkpoint_path(spark, "extract")
    write_extract(deals, path, "json")
    return read_extract(spark.read, path, "json", deals.schema)


SINK_NDJSON_GZIP_SQL = "SELECT * FROM deal_dumps"


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a deals table, then fully overwrite it with tonight's dump."""
    table = create_warehouse(spark).table("deals")
    for df in split_base_and_delta(Inputs(spark, data_dir).table("deal_dumps")):
        table.replace(df)
    return table.read()


SINK_REPLACE_SQL = f"SELECT * FROM deal_dumps WHERE extract_date >= '{TONIGHT}'"


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a log of order header versions with an initial append, then append tonight's delta."""
    table = create_warehouse(spark).table("order_header_versions")
    for df in split_base_and_delta(Inputs(spark, data_dir).table("order_headers")):
        table.append(df)
    return table.read()


SINK_APPEND_SQL = "SELECT * FROM order_headers"


def sink_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw app events partitioned by day, then overwrite the partitions covered by tonight's fetch."""
    table = create_warehouse(spark).table("raw_app_events")
    layout = partition_by_column("drop_date")
    base, delta = split_base_and_delta(
        Inputs(spark, data_dir).table("app_event_lines"), "fetched_on"
    )
    table.replace(base, layout)
    table.replace_partitions(
        delta, layout, [str(day) for day in list_distinct_dates(delta, "drop_date")]
    )
    return table.read()


SINK_DAY_PARTITION_SQL = f"""
    SELECT * FROM app_event_lines
    QUALIFY fetched_on >= '{TONIGHT}' OR max(fetched_on) OVER (PARTITION BY drop_date) < '{TONIGHT}'
"""


def sink_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table of order header versions, then rewrite it to keep only the latest version of each order."""
    table = create_warehouse(spark).table("order_headers")
    table.replace(Inputs(spark, data_dir).table("order_headers"))
    table.rewrite(lambda versions: get_state_as_of(versions, "orderid"))
    return table.read()


SINK_PUBLISH_SQL = f"SELECT * FROM {sql_state('order_headers')}"


def refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills of materials after last night's initial load and tonight's cursor-based incremental load."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    for run_date in (LAST_NIGHT, TONIGHT):
        refresh.refresh_table(ORDER_BOMS, inputs.on(run_date), warehouse, run_date)
    return ORDER_BOMS.table(warehouse).read()


REFRESH_TABLE_SQL = f"""
    WITH loaded AS (SELECT * FROM {sql_state("order_boms", LAST_NIGHT)}
                    WHERE greatest(createdat, updatedat) > 1420050590000),
    delta AS (SELECT * FROM {sql_state("order_boms", TONIGHT)} WHERE greatest(createdat, updatedat) > {CURSOR_MS})
    SELECT * FROM {sql_upsert("loaded", "delta", "orderbomid")}
"""
