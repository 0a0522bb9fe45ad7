"""Health check, repair and polling queries for the near-real-time replicas of the order tables."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightloom.analytics.audits import evaluate_cursor_overlaps
from nightloom.catalogue.orders import (
    ID_RANGE_SIZE,
    CHANGE_TIMES,
    KEYS,
    ORDER_FEEDS,
    WIDE_ORDER_LINES,
)
from nightloom.operators import quality
from nightloom.operators.join_view import join_fan_out
from nightloom.operators.merge import union_by_name
from nightloom.operators.versions import list_distinct_dates
from nightloom.plans.feed import Feed
from nightloom.plans.replica import (
    check_replicas,
    poll,
    poll_groups,
    repair_replicas,
    run_cycle,
)
from nightloom.queries.common import (
    LAST_NIGHT,
    TONIGHT,
    TWO_NIGHTS_AGO,
    create_warehouse,
    get_order_state,
    pick,
    restore_orders,
    sql_past_marks,
    sql_union_order_reports,
    sql_state,
    sql_upsert,
    sql_wide,
    read_stored_versions,
)
from nightloom.queries.nightly import DIRECT_ORDER_FEEDS
from nightloom.session import run_in_parallel, create_local_df
from nightloom.sinks.layouts import partition_by_id_range
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.inputs import Inputs

# The batch tables are two nights old. One replica is ahead of them, one is stale and one is missing.
BATCH_AS_OF = dict.fromkeys(KEYS, TWO_NIGHTS_AGO)
REPLICAS_AS_OF = {"order_headers": LAST_NIGHT, "order_lines": date(2024, 3, 27)}

OVERLAPS_MS = (0, 100, 10_000)

_CYCLE_LOG_SCHEMA = """
    data_object STRING, cycle_date DATE, created_mark BIGINT, updated_mark BIGINT, delta_rows BIGINT,
    replica_rows BIGINT
"""


def _create_batch_and_replicas(inputs: Inputs) -> tuple[Warehouse, Warehouse]:
    batch = create_warehouse(inputs.spark)
    replicas = create_warehouse(inputs.spark)
    run_in_parallel(
        inputs.spark,
        lambda args: restore_orders(inputs, *args),
        [(batch, BATCH_AS_OF), (replicas, REPLICAS_AS_OF)],
    )
    return batch, replicas


def _sql_count(table: str, as_of_dates: dict[str, date]) -> str:
    return (
        f"(SELECT count(*) FROM {sql_state(table, as_of_dates[table])})"
        if table in as_of_dates
        else "NULL::BIGINT"
    )


def _sql_is_reseeded(table: str) -> str:
    return f"coalesce({_sql_count(table, REPLICAS_AS_OF)} < {_sql_count(table, BATCH_AS_OF)}, true)"


def _sql_repaired(table: str) -> str:
    return f"""(SELECT * FROM {sql_state(table, BATCH_AS_OF[table])} WHERE {_sql_is_reseeded(table)} UNION ALL
                SELECT * FROM {sql_state(table, REPLICAS_AS_OF.get(table))} WHERE NOT {_sql_is_reseeded(table)})"""


def replica_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each replica, including the wide table's, has at least as many rows as its batch table."""
    inputs = Inputs(spark, data_dir)
    view = WIDE_ORDER_LINES
    batch = {
        table: get_order_state(inputs, table, as_of)
        for table, as_of in BATCH_AS_OF.items()
    }
    replicas = {
        table: get_order_state(inputs, table, as_of)
        for table, as_of in REPLICAS_AS_OF.items()
    }
    wide_count = join_fan_out(
        batch[view.lines], batch[view.details], view.join.on
    ).selectExpr(
        f"'{view.name}' AS table_name", "coalesce(sum(joined_rows), 0) AS row_count"
    )
    return quality.check_replica_health(
        union_by_name(quality.count_table_rows(batch), wide_count),
        union_by_name(quality.count_table_rows(replicas), wide_count),
    )


def _sql_both_counts(table: str, key: str) -> str:
    return f"SELECT {_sql_count(table, BATCH_AS_OF)} AS batch_rows, {_sql_count(table, REPLICAS_AS_OF)} AS replica_rows"


REPLICA_HEALTH_SQL = f"""
    SELECT data_object AS table_name, batch_rows, replica_rows,
           CASE WHEN replica_rows >= batch_rows THEN 'GOOD'
                WHEN replica_rows IS NULL THEN 'MISSING' ELSE 'BAD' END AS health
    FROM ({sql_union_order_reports(_sql_both_counts)}
          UNION ALL SELECT 'wide_order_lines', count(*), count(*)
          FROM {sql_wide(sql_state("order_lines", TWO_NIGHTS_AGO), sql_state("order_boms", TWO_NIGHTS_AGO))})
"""


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseed unhealthy and missing replicas from their batch tables, then report replica health."""
    batch, replicas = _create_batch_and_replicas(Inputs(spark, data_dir))
    reseeded = repair_replicas(batch, replicas, list(KEYS))
    return check_replicas(batch, replicas, list(KEYS)).withColumn(
        "reseeded", col("table_name").isin(reseeded)
    )


def _sql_health_after_repair(table: str, key: str) -> str:
    return f"""SELECT {_sql_count(table, BATCH_AS_OF)} AS batch_rows, count({key}) AS replica_rows, 'GOOD' AS health,
                      {_sql_is_reseeded(table)} AS reseeded FROM {_sql_repaired(table)}"""


REPLICA_REPAIR_SQL = f"""
    SELECT * RENAME (data_object AS table_name) FROM ({sql_union_order_reports(_sql_health_after_repair)})
"""


def replica_poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replicas after one cycle: check health, reseed where needed, then poll each replica."""
    inputs = Inputs(spark, data_dir)
    batch, replicas = _create_batch_and_replicas(inputs)
    cycle = run_cycle(ORDER_FEEDS, inputs, batch, replicas, TONIGHT)
    return read_stored_versions(replicas).withColumn(
        "reseeded", col("data_object").isin(list(cycle.reseeded))
    )


REPLICA_POLL_CYCLE_SQL = sql_union_order_reports(lambda table, key: f"""
        WITH replica AS {_sql_repaired(table)}, delta AS {sql_past_marks(sql_state(table), "replica")}
        SELECT {key} AS row_key, extract_date, createdat, updatedat, {_sql_is_reseeded(table)} AS reseeded
        FROM {sql_upsert("replica", "delta", key)}""")


def poll_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last night's order header replica after one poll with a 100 ms lookback from its watermarks."""
    inputs = Inputs(spark, data_dir)
    replicas = create_warehouse(spark)
    feed = DIRECT_ORDER_FEEDS["order_headers"]
    restore_orders(inputs, replicas, {feed.name: LAST_NIGHT})
    poll(feed, inputs, replicas, TONIGHT, overlap=100)
    return feed.table(replicas).read()


POLL_REPLICA_SQL = f"""
    WITH replica AS {sql_state("order_headers", LAST_NIGHT)},
    delta AS {sql_past_marks(sql_state("order_headers"), "replica", overlap=100)}
    SELECT * FROM {sql_upsert("replica", "delta", "orderid")}
"""


def replica_replace_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last night's order line replica after a poll that replaces all lines of each changed order."""
    inputs = Inputs(spark, data_dir)
    replica = create_warehouse(spark).table("order_lines")
    layout = partition_by_id_range("orderid", ID_RANGE_SIZE)
    replica.replace(
        get_order_state(inputs, "order_lines", LAST_NIGHT).withColumn(
            "from_delta", lit(False)
        ),
        layout,
    )
    source = get_order_state(inputs, "order_lines").withColumn("from_delta", lit(True))
    poll_groups(replica, source, "orderid", CHANGE_TIMES, layout)
    return pick(
        replica.read(),
        "orderlineid extract_date orderid productid createdat updatedat status from_delta",
    )


REPLICA_REPLACE_ORDER_GROUPS_SQL = f"""
    WITH replica AS (SELECT *, false AS from_delta FROM {sql_state("order_lines", LAST_NIGHT)}),
    changed AS {sql_past_marks(sql_state("order_lines"), "replica")},
    delta AS (SELECT *, true AS from_delta FROM {sql_state("order_lines")}
              WHERE orderlineid IN (SELECT orderlineid FROM changed) OR orderid IN (SELECT orderid FROM changed))
    SELECT orderlineid, extract_date, orderid, productid, createdat, updatedat, status, from_delta
    FROM {sql_upsert("replica", "delta", "orderid")}
"""


def replica_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill empty replicas with one poll per extract date and return each poll's watermarks and row counts."""
    inputs = Inputs(spark, data_dir)
    replicas = create_warehouse(spark)

    def backfill_replica(feed: Feed) -> list[tuple]:
        cycle_log = []
        for run_date in list_distinct_dates(inputs.table(feed.name)):
            poll_result = poll(feed, inputs.on(run_date), replicas, run_date)
            replica_row_count = feed.table(replicas).read().count()
            cycle_log.append(
                (
                    feed.name,
                    run_date,
                    *poll_result.marks.values(),
                    poll_result.delta_rows,
                    replica_row_count,
                )
            )
        return cycle_log

    return create_local_df(
        spark,
        chain(*run_in_parallel(spark, backfill_replica, DIRECT_ORDER_FEEDS.values())),
        _CYCLE_LOG_SCHEMA,
    )


def late_data_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late-arriving order headers each lookback window recovers and how many it misses."""
    headers = Inputs(spark, data_dir).table("order_headers")
    return evaluate_cursor_overlaps(
        headers, "orderid", CHANGE_TIMES, LAST_NIGHT, OVERLAPS_MS
    )


LATE_DATA_OVERLAP_SQL = " UNION ALL ".join(
    f"""(
    WITH replica AS {sql_state("order_headers", LAST_NIGHT)}, source AS {sql_state("order_headers")},
    delta AS {sql_past_marks("source", "replica", overlap=overlap)},
    polled AS {sql_upsert("replica", "delta", "orderid")}
    SELECT {overlap}::BIGINT AS overlap_ms, (SELECT count(*) FROM delta) AS delta_rows,
           (SELECT count(*) FROM polled) AS replica_rows,
           count(DISTINCT s.orderid) FILTER (p.orderid IS NULL) AS missing_keys,
           count(DISTINCT s.orderid) FILTER (p.extract_date < s.extract_date) AS stale_keys
    FROM source s LEFT JOIN (SELECT DISTINCT orderid, extract_date FROM polled) p ON p.orderid = s.orderid)"""
    for overlap in OVERLAPS_MS
)
