"""Standalone queries for the joins, aggregations, sorts and unions used by the merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from nightloom.catalogue.exports import SECTION_ORDER
from nightloom.catalogue.orders import CHANGE_TIMES, KEYS
from nightloom.operators import changes, quality
from nightloom.operators.join_view import enrich
from nightloom.operators.keys import select_distinct
from nightloom.operators.merge import max_time_per_group, union_by_name, anti_join
from nightloom.operators.ordering import sort_rows, take_first
from nightloom.operators.reshape import flatten_repeated
from nightloom.queries.common import (
    CURSOR_MS,
    LAST_NIGHT,
    TONIGHT,
    split_base_and_delta,
    get_current_orders,
    get_order_state,
    union_order_reports,
    sql_latest,
    sql_union_order_reports,
    sql_state,
)
from nightloom.queries.exports import LAYOUT_SECTIONS
from nightloom.sources.inputs import Inputs

_COUNTED_TABLES = (*KEYS, "location_pings", "deal_dumps", "page_layouts", "mail_log")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to bills of materials on product ID, dropping unmatched lines."""
    inputs = Inputs(spark, data_dir)
    joined = enrich(
        get_order_state(inputs, "order_lines"),
        get_order_state(inputs, "order_boms"),
        "productid",
        "orderlineid",
    )
    return joined.select(
        "line.productid",
        "orderlineid",
        "orderbomid",
        "vouchercode",
        "merchantid",
        "finalprice",
    )


JOIN_INNER_SQL = f"""
    SELECT productid, orderlineid, orderbomid, vouchercode, merchantid, finalprice
    FROM {sql_state("order_lines")} JOIN {sql_state("order_boms")} USING (productid)
"""


def join_anti_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti join the previous night's order headers against the current delta on order ID."""
    inputs = Inputs(spark, data_dir)
    _, delta = split_base_and_delta(inputs.table("order_headers"))
    return anti_join(
        get_order_state(inputs, "order_headers", LAST_NIGHT), delta, ["orderid"]
    )


JOIN_ANTI_KEY_SQL = (
    f"SELECT * FROM {sql_state('order_headers')} WHERE extract_date < '{TONIGHT}'"
)


def join_anti_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti join existing page layouts against the current delta on layout ID and version."""
    base, delta = split_base_and_delta(Inputs(spark, data_dir).table("page_layouts"))
    return anti_join(base, delta, ["layoutid", "version"])


JOIN_ANTI_COMPOSITE_SQL = f"""
    SELECT * FROM page_layouts p
    WHERE extract_date < '{TONIGHT}' AND NOT EXISTS (
        FROM page_layouts WHERE extract_date >= '{TONIGHT}' AND layoutid = p.layoutid AND version = p.version)
"""


def join_scalar_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers updated at or after the previous high-water mark minus a 100 ms lookback."""
    inputs = Inputs(spark, data_dir)
    base, _ = split_base_and_delta(inputs.table("order_headers"))
    headers = get_order_state(inputs, "order_headers")
    high_water_mark = changes.compute_high_water_marks(base, ["updatedat"])
    return changes.filter_by_bound(
        headers, high_water_mark, lambda bound: col("updatedat") >= bound - 100
    )


JOIN_SCALAR_THRESHOLD_SQL = f"""
    SELECT * FROM {sql_state("order_headers")}
    WHERE updatedat >= (SELECT max(updatedat) - 100 FROM order_headers WHERE extract_date < '{TONIGHT}')
"""


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest creation and update timestamps in each order table's change log."""
    inputs = Inputs(spark, data_dir)
    return union_order_reports(
        lambda table, key: changes.compute_high_water_marks(
            inputs.table(table), CHANGE_TIMES
        )
    )


HIGH_WATER_MARKS_SQL = sql_union_order_reports(
    lambda table, key: f"SELECT max(createdat) AS createdat, max(updatedat) AS updatedat FROM {table}"
)


def delta_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest timestamp in the current location ping delta, falling back to the cursor."""
    _, delta = split_base_and_delta(Inputs(spark, data_dir).table("location_pings"))
    return changes.compute_lower_bound(delta, "time_ms", CURSOR_MS)


DELTA_LOWER_BOUND_SQL = f"""
    SELECT coalesce(min(time_ms), {CURSOR_MS}) AS time_ms FROM location_pings WHERE extract_date >= '{TONIGHT}'
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each typed input table."""
    inputs = Inputs(spark, data_dir)
    return quality.count_table_rows(
        {name: inputs.table(name) for name in _COUNTED_TABLES}
    )


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _COUNTED_TABLES
)


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ping timestamp per customer, hotspot and action type."""
    pings = Inputs(spark, data_dir).table("location_pings")
    return max_time_per_group(
        pings, ["customerid", "hotspotentered", "actiontype"], "time_ms"
    )


GROUP_MAX_SQL = """
    SELECT customerid, hotspotentered, actiontype, max(time_ms) AS time_ms FROM location_pings GROUP BY ALL
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct layout ID and version pairs across all deliveries."""
    return select_distinct(
        Inputs(spark, data_dir).table("page_layouts"), ["layoutid", "version"]
    )


DISTINCT_ROWS_SQL = "SELECT DISTINCT layoutid, version FROM page_layouts"


def sort_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all layout sections by layout, version and position."""
    sections = flatten_repeated(
        Inputs(spark, data_dir).table("page_layouts"), "sectiondefinitions"
    )
    return sort_rows(
        sections.select(*SECTION_ORDER, "sectionid", "platform", "category"),
        SECTION_ORDER,
    )


SORT_SECTIONS_SQL = f"""
    SELECT layoutid, version, s.sortorder, s.sectionid, platform, s.category FROM {LAYOUT_SECTIONS}
    ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently updated orders."""
    orders = get_current_orders(
        Inputs(spark, data_dir), "order_headers", "updatedat", "status", "payable"
    )
    return take_first(orders, [desc_nulls_last("updatedat"), "orderid"], 100)


LIMIT_ROWS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY updatedat DESC NULLS LAST, orderid))::INTEGER AS row_no,
           orderid, updatedat, status, payable
    FROM {sql_latest("order_headers")} QUALIFY row_no <= 100
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three order change logs into an audit trail of who updated each order and when."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        *[
            inputs.table(table).select(
                "orderid", "extract_date", "updatedat", "updatedby"
            )
            for table in KEYS
        ]
    )


UNION_ALL_SQL = " UNION ALL ".join(
    f"SELECT orderid, extract_date, updatedat, updatedby FROM {table}" for table in KEYS
)
