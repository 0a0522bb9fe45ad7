"""Order queries: incremental loads, wide table refreshes and extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from nightloom.analytics.commerce import period_totals
from nightloom.catalogue.orders import (
    CANCELLED_ORDERS,
    HEADER_SCHEMA,
    LINES_WITH_UNDATED,
    ORDER_LINES,
    TWO_SIDED_WIDE_ORDER_LINES,
)
from nightloom.folders import new_checkpoint_path
from nightloom.functions.periods import CUSTOM_PERIOD, NAMED_PERIODS, resolve_period
from nightloom.functions.times import (
    day_label,
    epoch_to_date,
    format_epoch,
    month_label,
    scale_epoch,
    millis_to_seconds,
)
from nightloom.operators.ordering import take_first
from nightloom.operators.versions import list_distinct_dates
from nightloom.plans.feed import Feed
from nightloom.plans.refresh import create_missing_tables, refresh_table
from nightloom.queries.common import (
    LAST_NIGHT,
    WIDE_SUMMARY,
    get_current_orders,
    create_warehouse,
    get_order_state,
    pick,
    sql_latest,
    sql_local_text,
    sql_local_time,
    sql_replay,
    sql_state,
    sql_upsert,
    sql_wide,
)
from nightloom.sinks.extracts import write_extract
from nightloom.sources.extracts import read_extract
from nightloom.sources.inputs import Inputs

REPORT_DATE = date(2024, 3, 27)
CUSTOM_RANGE = (date(2024, 3, 10), date(2024, 2, 20))


def _replay_nightly_loads(feed: Feed, spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    for run_date in list_distinct_dates(inputs.table(feed.source.table.name)):
        refresh_table(feed, inputs.on(run_date), warehouse, run_date)
    create_missing_tables(feed, inputs, warehouse)
    return feed.table(warehouse).read()


def order_lines_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load order lines by staging each nightly delta as CSV and upserting it."""
    return _replay_nightly_loads(ORDER_LINES, spark, data_dir)


ORDER_LINES_INCREMENTAL_LOAD_SQL = (
    f"SELECT * EXCLUDE (loaded_on) FROM {sql_replay('order_lines')}"
)


def status_filtered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only changed rows with a cancelled status and return every order ever extracted as cancelled."""
    orders = _replay_nightly_loads(CANCELLED_ORDERS, spark, data_dir)
    return pick(
        orders,
        "orderid extract_date createdat updatedat updatedby status customerid payable",
    )


STATUS_FILTERED_LOAD_SQL = f"""
    SELECT orderid, extract_date, createdat, updatedat, updatedby, status, customerid, payable
    FROM {sql_replay("order_headers", "status = 7 AND updatedat > cursor_ms")}
"""


def undated_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load order lines, re-extracting rows with a null creation time on every run."""
    lines = _replay_nightly_loads(LINES_WITH_UNDATED, spark, data_dir)
    return pick(
        lines,
        "orderlineid extract_date orderid productid createdat updatedat status loaded_on",
    )


UNDATED_ROWS_LOAD_SQL = f"""
    SELECT orderlineid, extract_date, orderid, productid, createdat, updatedat, status, loaded_on
    FROM {sql_replay("order_lines", "createdat IS NULL OR createdat > cursor_ms OR updatedat > cursor_ms")}
"""


def wide_refresh_with_detail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the previous night's wide table for changed lines and late-arriving or corrected bills of materials."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    view = TWO_SIDED_WIDE_ORDER_LINES
    view.rebuild(
        warehouse,
        get_order_state(inputs, view.lines, LAST_NIGHT),
        get_order_state(inputs, view.details, LAST_NIGHT),
    )
    view.refresh_from(
        warehouse,
        get_order_state(inputs, view.lines),
        get_order_state(inputs, view.details),
    )
    return warehouse.table(view.name).read().select(*WIDE_SUMMARY)


_BOM_TIMES = ("b.createdat AS bom_created", "b.updatedat AS bom_updated")

WIDE_REFRESH_WITH_DETAIL_CHANGES_SQL = f"""
    WITH stored AS {sql_wide(sql_state("order_lines", LAST_NIGHT), sql_state("order_boms", LAST_NIGHT), _BOM_TIMES)},
    marks AS (SELECT max(createdat) - 100 AS lc, max(updatedat) - 100 AS lu,
                     max(bom_created) - 100 AS bc, max(bom_updated) - 100 AS bu FROM stored),
    products AS (SELECT productid FROM {sql_state("order_boms")}, marks WHERE createdat >= bc OR updatedat >= bu),
    changed AS (SELECT l.* FROM {sql_state("order_lines")} l, marks
                WHERE lc + lu + bc + bu IS NULL OR createdat >= lc OR updatedat >= lu
                   OR productid IN (SELECT productid FROM products)),
    delta AS {sql_wide("changed", sql_state("order_boms"), _BOM_TIMES)}
    SELECT * EXCLUDE (bom_created, bom_updated) FROM {sql_upsert("stored", "delta", "orderlineid")}
"""


def csv_extract_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all order headers through gzipped CSV without changing any values."""
    extract_path = new_checkpoint_path(spark, "extract")
    write_extract(Inputs(spark, data_dir).table("order_headers"), extract_path, "csv")
    return read_extract(spark.read, extract_path, "csv", HEADER_SCHEMA)


CSV_EXTRACT_ROUND_TRIP_SQL = "SELECT * FROM order_headers"


def capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 oldest order lines with deterministic row numbers."""
    columns = "orderid", "productid", "createdat", "updatedat", "status"
    lines = get_current_orders(Inputs(spark, data_dir), "order_lines", *columns)
    return take_first(lines, [asc_nulls_last("createdat"), "orderlineid"], 5000)


CAPPED_EXTRACT_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY createdat NULLS LAST, orderlineid) AS INTEGER) AS row_no,
           orderlineid, orderid, productid, createdat, updatedat, status
    FROM {sql_latest("order_lines")} QUALIFY row_no <= 5000
"""


def report_period_filter(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute order counts and totals for each named reporting period and one custom date range."""
    periods = [resolve_period(run_date, name) for name in NAMED_PERIODS]
    periods.append(resolve_period(run_date, CUSTOM_PERIOD, *CUSTOM_RANGE))
    return period_totals(
        get_current_orders(
            Inputs(spark, data_dir), "order_headers", "createdat", "totalprice"
        ),
        periods,
    )


REPORT_PERIOD_FILTER_SQL = f"""
    SELECT period, first_day::DATE AS first_day, last_day::DATE AS last_day,
           count(created_on) AS order_count, coalesce(sum(totalprice), 0)::BIGINT AS total_price
    FROM (VALUES ('TODAY', '2024-03-27', '2024-03-27'), ('YESTERDAY', '2024-03-26', '2024-03-26'),
                 ('LAST_7_DAYS', '2024-03-20', '2024-03-26'), ('LAST_14_DAYS', '2024-03-13', '2024-03-26'),
                 ('LAST_WEEK', '2024-03-18', '2024-03-24'), ('LAST_BUSINESS_WEEK', '2024-03-18', '2024-03-22'),
                 ('LAST_WEEK_SUN_SAT', '2024-03-17', '2024-03-23'), ('THIS_WEEK_SUN_TODAY', '2024-03-24', '2024-03-27'),
                 ('THIS_WEEK_MON_TODAY', '2024-03-25', '2024-03-27'), ('THIS_MONTH', '2024-03-01', '2024-03-31'),
                 ('LAST_MONTH', '2024-02-01', '2024-02-29'), ('ALL_TIME', NULL, NULL),
                 ('CUSTOM_DATE', '2024-02-20', '2024-03-10')) periods(period, first_day, last_day)
    LEFT JOIN (SELECT {sql_local_time("createdat")}::DATE AS created_on, totalprice FROM {sql_latest("order_headers")})
      ON created_on BETWEEN coalesce(first_day::DATE, created_on) AND coalesce(last_day::DATE, created_on)
    GROUP BY ALL
"""


def epoch_and_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order version's creation time to epoch seconds, dates, a local time string and filename labels."""
    versions = (
        Inputs(spark, data_dir)
        .table("order_headers")
        .select("orderid", "extract_date", "createdat")
        .distinct()
    )
    epoch_seconds = millis_to_seconds(col("createdat"))
    local_date = epoch_to_date(epoch_seconds)
    return versions.select(
        "orderid",
        "extract_date",
        epoch_seconds.alias("created_seconds"),
        scale_epoch(epoch_seconds, "ms").alias("cursor_ms"),
        epoch_to_date(epoch_seconds, "UTC").alias("utc_date"),
        format_epoch(epoch_seconds).alias("local_text"),
        day_label(local_date, 1).alias("day_minus_1"),
        day_label(local_date, 2).alias("day_minus_2"),
        month_label(local_date).alias("this_month"),
        month_label(local_date, 1).alias("last_month"),
    )


EPOCH_AND_PERIOD_LABELS_SQL = f"""
    SELECT orderid, extract_date, floor(createdat / 1000)::BIGINT AS created_seconds,
           created_seconds * 1000 AS cursor_ms,
           epoch_ms(createdat)::DATE AS utc_date, {sql_local_text("createdat")} AS local_text,
           strftime(created_on - 1, '%Y%m%d') AS day_minus_1, strftime(created_on - 2, '%Y%m%d') AS day_minus_2,
           strftime(created_on, '%Y%m') AS this_month, strftime(created_on - INTERVAL 1 MONTH, '%Y%m') AS last_month
    FROM (SELECT DISTINCT orderid, extract_date, createdat, {sql_local_time("createdat")}::DATE AS created_on
          FROM order_headers)
"""
