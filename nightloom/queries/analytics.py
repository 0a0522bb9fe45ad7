"""Audits of the incremental loads, profiles of the raw inputs, and business reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightloom.analytics import audits, commerce, profiles
from nightloom.analytics.clusters import cluster_positions, count_pings_by_position
from nightloom.catalogue.documents import GATEWAYS, PAYMENTS
from nightloom.catalogue.exports import live_deals
from nightloom.catalogue.orders import CHANGE_TIMES, WIDE_ORDER_LINES
from nightloom.catalogue.reports import MAIL_LOOKUP
from nightloom.folders import new_checkpoint_path, materialize
from nightloom.operators.hierarchy import find_roots
from nightloom.operators.merge import union_by_name
from nightloom.operators.quality import get_valid_rows
from nightloom.operators.reshape import route
from nightloom.operators.versions import EXTRACT_DATE, list_distinct_dates
from nightloom.queries.common import (
    LAST_NIGHT,
    get_current_orders,
    read_valid_records,
    union_order_reports,
    sql_latest,
    sql_local_time,
    sql_past_marks,
    sql_union_order_reports,
    sql_replay,
    sql_upsert,
    sql_wide,
)
from nightloom.queries.exports import DEAL_OFFERS
from nightloom.sources.inputs import Inputs

PROFILED_COLUMNS = ("orderlineid", "orderid", "productid", "vouchercode")
LATENESS_PERCENTILES = (25, 50, 75, 90, 99)
JOIN_KEYS = {
    "order_lines": "productid",
    "order_boms": "merchantid",
    "location_pings": "customerid",
    "mail_log": "issueid",
}
ACTIVITY_AREAS = 12


def incremental_vs_full_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys in each order table that nightly cursor-based loads missed or left stale."""
    inputs = Inputs(spark, data_dir)
    return union_order_reports(
        lambda table, key: audits.find_missed_changes(
            inputs.table(table), key, CHANGE_TIMES
        )
    )


INCREMENTAL_VS_FULL_RECONCILE_SQL = sql_union_order_reports(lambda table, key: f"""
        SELECT {key} AS row_key, if(loaded_date IS NULL, 'missing', 'stale') AS problem, loaded_date, newest_date
        FROM (SELECT {key}, max(extract_date) AS newest_date FROM {table} GROUP BY ALL)
        LEFT JOIN (SELECT DISTINCT {key}, extract_date AS loaded_date FROM {sql_replay(table)}) USING ({key})
        WHERE loaded_date IS DISTINCT FROM newest_date""")


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys inserted and updated, and the rows replaced and kept, per order table and nightly upsert."""
    inputs = Inputs(spark, data_dir)
    return union_order_reports(
        lambda table, key: audits.compute_upsert_stats(inputs.table(table), key)
    )


MERGE_CHANGE_COUNTS_SQL = sql_union_order_reports(
    lambda table, key: f"""
        WITH deltas AS (SELECT extract_date AS night, count(*) AS delta_rows, count(DISTINCT {key}) AS delta_keys
                        FROM {table} GROUP BY ALL),
        stored AS (SELECT night, {key}, ({key}, night) IN (SELECT ({key}, extract_date) FROM {table}) AS replaced
                   FROM {table} JOIN deltas ON extract_date < night
                   QUALIFY extract_date = max(extract_date) OVER (PARTITION BY {key}, night))
        SELECT night AS extract_date, delta_rows, delta_keys - count(DISTINCT {key}) FILTER (replaced) AS inserted_keys,
               count(DISTINCT {key}) FILTER (replaced) AS updated_keys, count(*) FILTER (replaced) AS replaced_rows,
               count(*) FILTER (NOT replaced) AS surviving_rows, surviving_rows + delta_rows AS table_rows
        FROM deltas LEFT JOIN stored USING (night) GROUP BY night, delta_rows, delta_keys"""
)


def wide_table_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows where an incremental refresh of the previous run's wide table differs from a full rebuild."""
    inputs = Inputs(spark, data_dir)
    view = WIDE_ORDER_LINES
    lines_df = inputs.table(view.lines)
    boms_df = inputs.table(view.details)
    return audits.find_stale_view_rows(
        view.join, lines_df, boms_df, "orderbomid", LAST_NIGHT
    )


def _sql_dated_join(as_of_date: date | None) -> str:
    extra_columns = (
        "orderbomid",
        "l.extract_date AS line_date",
        "b.extract_date AS bom_date",
    )
    return sql_wide(
        sql_latest("order_lines", as_of_date),
        sql_latest("order_boms", as_of_date),
        extra_columns,
    )


WIDE_TABLE_STALENESS_SQL = f"""
    WITH stored AS {_sql_dated_join(LAST_NIGHT)}, rebuilt AS {_sql_dated_join(None)},
    delta AS {sql_past_marks("rebuilt", "stored", ">=", 100)}
    SELECT orderlineid, orderbomid,
           CASE WHEN r.line_date IS NULL THEN 'missing' WHEN rebuilt.line_date IS NULL THEN 'extra'
                WHEN r.line_date <> rebuilt.line_date THEN 'stale_line' ELSE 'stale_bom' END AS problem
    FROM {sql_upsert("stored", "delta", "orderlineid")} r FULL JOIN rebuilt USING (orderlineid, orderbomid)
    WHERE r.line_date IS DISTINCT FROM rebuilt.line_date OR r.bom_date IS DISTINCT FROM rebuilt.bom_date
"""


def order_join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that are unmatched or fan out when order lines are joined to bills of materials."""
    inputs = Inputs(spark, data_dir)
    lines_df = get_current_orders(inputs, "order_lines", "productid")
    boms_df = get_current_orders(inputs, "order_boms", "productid")
    return audits.find_join_key_issues(lines_df, boms_df, "productid")


ORDER_JOIN_INTEGRITY_SQL = f"""
    SELECT productid,
           CASE WHEN boms IS NULL THEN 'no_bom' WHEN lines IS NULL THEN 'no_line' ELSE 'fan_out' END AS problem,
           coalesce(lines, 0) AS line_count, coalesce(boms, 0) AS bom_count, line_count * bom_count AS joined_rows
    FROM (SELECT productid, count(*) AS lines FROM {sql_latest("order_lines")} GROUP BY ALL)
    FULL JOIN (SELECT productid, count(*) AS boms FROM {sql_latest("order_boms")} GROUP BY ALL) USING (productid)
    WHERE lines IS NULL OR boms IS DISTINCT FROM 1
"""


def order_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history as validity intervals (SCD Type 2), for point-in-time reporting."""
    return commerce.compute_status_intervals(
        Inputs(spark, data_dir).table("order_headers"), "orderid"
    )


ORDER_STATUS_SPELLS_SQL = """
    WITH versions AS (
        SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY extract_date)
                  - row_number() OVER (PARTITION BY orderid, status ORDER BY extract_date) AS island
        FROM (SELECT DISTINCT orderid, extract_date, status FROM order_headers))
    SELECT orderid, (row_number() OVER spells)::INTEGER AS spell_no, status, min(extract_date) AS valid_from,
           lead(min(extract_date)) OVER spells AS valid_to, count(*) AS version_count
    FROM versions GROUP BY orderid, status, island
    WINDOW spells AS (PARTITION BY orderid ORDER BY min(extract_date))
"""


def deal_offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers of live deals that were added, removed, sold out or restocked between consecutive extracts."""
    dumps_df = Inputs(spark, data_dir).table("deal_dumps")
    return commerce.offer_changes(dumps_df, live_deals(dumps_df))


DEAL_OFFER_CHANGES_SQL = f"""
    WITH steps AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
                   FROM deal_dumps GROUP BY extract_date QUALIFY previous_date IS NOT NULL),
    offers AS (SELECT extract_date AS night, dealid, o.offerid, coalesce(bool_or(o.issoldout), false) AS sold_out
               FROM {DEAL_OFFERS} WHERE ispublished AND NOT isdeleted AND dealid IS NOT NULL AND o.offerid IS NOT NULL
               GROUP BY ALL)
    SELECT extract_date, dealid, offerid, previous_date,
           CASE WHEN earlier.night IS NULL THEN 'added' WHEN later.night IS NULL THEN 'removed'
                WHEN later.sold_out THEN 'sold_out' ELSE 'restocked' END AS change_type
    FROM (FROM steps JOIN offers ON night = extract_date) later
    FULL JOIN (FROM steps JOIN offers ON night = previous_date) earlier
      USING (extract_date, previous_date, dealid, offerid)
    WHERE later.sold_out IS DISTINCT FROM earlier.sold_out
"""


def mailing_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sends, bounces, opens, clicks, purchases and unsubscribes per mailing."""
    mail_log_df = Inputs(spark, data_dir).table("mail_log")
    return commerce.mailing_engagement(
        mail_log_df, read_valid_records(MAIL_LOOKUP, spark, data_dir)
    )


def payment_order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest dump's successful payments against each order's payable amount."""
    inputs = Inputs(spark, data_dir)
    raw_df = PAYMENTS.source.fetch(inputs)
    latest_df = get_valid_rows(
        PAYMENTS.source.check(
            raw_df.filter(col(EXTRACT_DATE).isin(list_distinct_dates(raw_df)[-1:]))
        )
    )
    payments_df = commerce.successful_payments(
        route(materialize(latest_df, new_checkpoint_path(spark, "payments")), GATEWAYS)
    )
    return commerce.reconcile_payments(
        payments_df, get_current_orders(inputs, "order_headers", "payable")
    )


def merchant_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voucher counts, order counts and gross value per merchant and day."""
    inputs = Inputs(spark, data_dir)
    lines_df = get_current_orders(
        inputs, "order_lines", "productid", "orderid", "createdat", "iscancelled"
    )
    boms_df = get_current_orders(
        inputs, "order_boms", "productid", "merchantid", "finalprice"
    )
    return commerce.merchant_daily_totals(lines_df, boms_df)


MERCHANT_DAILY_TOTALS_SQL = f"""
    SELECT merchantid, {sql_local_time("createdat")}::DATE AS order_date, count(*) AS wide_rows,
           count(DISTINCT orderlineid) AS voucher_count,
           count(DISTINCT orderlineid) FILTER (iscancelled = 't') AS cancelled_count,
           count(DISTINCT orderid) AS order_count, try_cast(coalesce(sum(finalprice), 0) AS BIGINT) AS gross_value
    FROM {sql_wide(sql_latest("order_lines"), sql_latest("order_boms"), ["iscancelled"])} GROUP BY ALL
"""


def order_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each order's root order and depth in the parent hierarchy, flagging cycles."""
    orders_df = get_current_orders(
        Inputs(spark, data_dir), "order_headers", "parentorderid"
    )
    return find_roots(orders_df, "orderid", "parentorderid").withColumnRenamed(
        "root", "root_orderid"
    )


ORDER_FAMILY_ROOTS_SQL = f"""
    WITH RECURSIVE links AS (SELECT orderid, parentorderid FROM {sql_latest("order_headers")}),
    family AS (
        SELECT orderid, orderid AS root_orderid, 0::BIGINT AS depth FROM links
        WHERE parentorderid IS NULL OR parentorderid NOT IN (SELECT orderid FROM links)
        UNION ALL
        SELECT links.orderid, root_orderid, depth + 1 FROM links JOIN family ON parentorderid = family.orderid)
    SELECT orderid, root_orderid, depth, depth IS NULL AS is_circular FROM links LEFT JOIN family USING (orderid)
"""


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and approximate distinct counts of order lines, per nightly extract and cumulatively."""
    return profiles.profile_extracts(
        Inputs(spark, data_dir).table("order_lines"), PROFILED_COLUMNS
    )


def approx_commit_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far late commits lag behind the run that missed them, to size the cursor overlap."""
    inputs = Inputs(spark, data_dir)
    return union_order_reports(
        lambda table, key: profiles.commit_lateness(
            inputs.table(table), key, CHANGE_TIMES, LATENESS_PERCENTILES
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join key values that account for 1% or more of a large table's rows and would cause join skew."""
    inputs = Inputs(spark, data_dir)
    reports = [
        profiles.find_hot_keys(inputs.table(table), column).selectExpr(
            f"'{table}.{column}' AS key_column", "*"
        )
        for table, column in JOIN_KEYS.items()
    ]
    return union_by_name(*reports)


def location_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every position reported by the app to one of twelve activity clusters."""
    return cluster_positions(
        count_pings_by_position(Inputs(spark, data_dir).table("location_pings")),
        ACTIVITY_AREAS,
    )
