"""End-to-end nightly runs, driven by the manifest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from nightloom.analytics.validation import validate_table
from nightloom.catalogue import FEEDS
from nightloom.catalogue.documents import DOCUMENT_FEEDS, undeclared_feed
from nightloom.catalogue.orders import (
    KEYS,
    ORDER_BOMS,
    ORDER_FEEDS,
    ORDER_LINES,
    WIDE_ORDER_LINES,
)
from nightloom.clock import run_start_epoch
from nightloom.functions.times import epoch_to_date
from nightloom.operators.merge import union_by_name
from nightloom.operators.versions import list_distinct_dates
from nightloom.plans.load import LOADED, REJECTED
from nightloom.plans.nightly import (
    ObjectRun,
    default_manifest,
    read_history,
    run_nightly,
)
from nightloom.plans.views import run_nightly_then_view
from nightloom.queries.common import (
    CURSOR,
    CURSOR_MS,
    LAST_NIGHT,
    NOW,
    TWO_NIGHTS_AGO,
    WIDE_SUMMARY,
    create_warehouse,
    get_order_state,
    union_order_reports,
    restore_orders,
    sql_past_marks,
    sql_union_order_reports,
    sql_state,
    sql_upsert,
    sql_wide,
    read_stored_versions,
)
from nightloom.queries.history import RESOLVE_CURSORS_SQL
from nightloom.session import create_local_df
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.inputs import Inputs

# Date of each order table's last successful load. The previous night's bill of materials (BOM) load failed.
STORED_AS_OF = {
    "order_headers": LAST_NIGHT,
    "order_lines": LAST_NIGHT,
    "order_boms": TWO_NIGHTS_AGO,
}

# Order feeds for runs that don't need to stage their deltas as CSV.
DIRECT_ORDER_FEEDS = {feed.name: feed.with_source(as_csv=False) for feed in ORDER_FEEDS}

_OBJECT_SUMMARY_SCHEMA = """
    data_object STRING, cursor_epoch BIGINT, extract_status STRING, transform_status STRING, load_status STRING,
    loaded_deliveries BIGINT, refused_deliveries BIGINT, loaded_records BIGINT, bad_records BIGINT, failure STRING
"""


def _create_baseline_warehouse(inputs: Inputs) -> Warehouse:
    warehouse = create_warehouse(inputs.spark)
    restore_orders(inputs, warehouse, STORED_AS_OF)
    warehouse.history.append(inputs.table("run_history"))
    return warehouse


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three order tables, from cursor lookup to recording run history, and return their row versions."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_baseline_warehouse(inputs)
    manifest = inputs.table("feed_manifest").filter(col("data_object").isin(*KEYS))
    run_nightly(manifest, NOW, warehouse, inputs, FEEDS).raise_unexpected()
    return read_stored_versions(warehouse)


def _sql_refreshed(table: str, last_load_date: date, cursor_ms: str | int) -> str:
    delta = f"(SELECT * FROM {sql_state(table)} WHERE createdat > {cursor_ms} OR updatedat > {cursor_ms})"
    return sql_upsert(sql_state(table, last_load_date), delta, KEYS[table])


def _sql_cursor(table: str) -> str:
    return f"""(SELECT cursor_epoch * 1000 FROM ({RESOLVE_CURSORS_SQL}) JOIN feed_manifest USING (data_object)
                WHERE data_object = '{table}' AND run_flag = 'RUN' AND extract_flag = 'RUN' AND load_flag = 'RUN')"""


NIGHTLY_REFRESH_SQL = sql_union_order_reports(lambda table, key: f"""
        SELECT {key} AS row_key, extract_date, createdat, updatedat
        FROM {_sql_refreshed(table, STORED_AS_OF[table], _sql_cursor(table))}""")


def nightly_refresh_then_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled two-step job after a successful previous run: refresh lines and BOMs, then the wide table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    view = WIDE_ORDER_LINES
    source_tables = [view.lines, view.details]
    restore_orders(inputs, warehouse, dict.fromkeys(source_tables, LAST_NIGHT))
    view.rebuild(warehouse, *[warehouse.table(table).read() for table in source_tables])
    manifest = default_manifest(spark, source_tables, start_epoch=CURSOR)
    run_nightly_then_view(manifest, NOW, warehouse, inputs, DIRECT_ORDER_FEEDS, view)
    return warehouse.table(view.name).read().select(*WIDE_SUMMARY)


NIGHTLY_REFRESH_THEN_WIDE_TABLE_SQL = f"""
    WITH stored AS {sql_wide(sql_state(ORDER_LINES.name, LAST_NIGHT), sql_state(ORDER_BOMS.name, LAST_NIGHT))},
    changed AS {sql_past_marks(_sql_refreshed(ORDER_LINES.name, LAST_NIGHT, CURSOR_MS), "stored", ">=", 100)},
    delta AS {sql_wide("changed", _sql_refreshed(ORDER_BOMS.name, LAST_NIGHT, CURSOR_MS))}
    SELECT * FROM {sql_upsert("stored", "delta", "orderlineid")}
"""


def nightly_document_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the manifest's document feeds for each dump date and return the resulting run history."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    dumps = inputs.table("document_dumps")
    document_manifest = inputs.table("feed_manifest").join(
        dumps.selectExpr("feed AS data_object").distinct(), "data_object"
    )
    entries = document_manifest.collect()
    feeds = {entry.data_object: undeclared_feed(entry.data_object) for entry in entries}
    feeds |= {feed.name: feed for feed in DOCUMENT_FEEDS}
    manifest = create_local_df(spark, entries, document_manifest.schema)
    for run_date in list_distinct_dates(dumps):
        run_nightly(
            manifest, run_start_epoch(run_date), warehouse, inputs, feeds
        ).raise_unexpected()
    return read_history(warehouse).select(
        "job_id",
        epoch_to_date(col("etl_job_start_epoch")).alias("run_date"),
        "data_object",
        "etl_task",
        col("data_object_task_status").alias("task_status"),
    )


def nightly_refresh_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh for the full manifest and return one summary row per data object.

    The order tables are refreshed from their cursors. The other feeds are new to this warehouse, so
    all their deliveries are backfilled. ``table_rows`` is null for a data object with no rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _create_baseline_warehouse(inputs)
    report = run_nightly(inputs.table("feed_manifest"), NOW, warehouse, inputs, FEEDS)
    report.raise_unexpected()
    table_dfs = [
        table.read().select(lit(name).alias("data_object"))
        for name, feed in FEEDS.items()
        for table in feed.tables(warehouse)
        if table.exists()
    ]
    row_counts = (
        union_by_name(*table_dfs)
        .groupBy("data_object")
        .agg(count("*").alias("table_rows"))
    )
    return create_local_df(
        spark, map(_summarize_run, report.objects), _OBJECT_SUMMARY_SCHEMA
    ).join(row_counts, "data_object", "left")


def _summarize_run(run: ObjectRun) -> tuple:
    loaded_deliveries = [
        delivery for delivery in run.deliveries if delivery.status == LOADED
    ]
    return (
        run.name,
        run.cursor,
        *[task.status for task in run.tasks],
        len(loaded_deliveries),
        sum(delivery.status == REJECTED for delivery in run.deliveries),
        sum(delivery.good_count for delivery in loaded_deliveries),
        sum(delivery.bad_count for delivery in run.deliveries),
        str(run.error) if run.error else None,
    )


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the order tables and validate every row against the source, returning one row per table and check."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_baseline_warehouse(inputs)
    report = run_nightly(
        default_manifest(spark, list(KEYS)), NOW, warehouse, inputs, DIRECT_ORDER_FEEDS
    )
    report.raise_unexpected()
    runs_by_table = {run.name: run for run in report.objects}

    def validate(table: str, key: str) -> DataFrame:
        run = runs_by_table[table]
        high_water_marks = FEEDS[table].source.changes.marks_at(run.cursor)
        checks = validate_table(
            get_order_state(inputs, table),
            warehouse.table(table).read(),
            [key],
            high_water_marks,
        )
        return checks.selectExpr(
            "*",
            f"{run.cursor}L AS cursor_epoch",
            f"'{run.tasks[-1].status}' AS load_status",
        )

    return union_order_reports(validate)
