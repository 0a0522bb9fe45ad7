"""Shared helpers for the predefined jobs: run dates, warehouse setup and DuckDB SQL builders."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from nightloom.catalogue import FEEDS
from nightloom.catalogue.orders import KEYS
from nightloom.clock import next_cursor, run_start_epoch
from nightloom.folders import new_checkpoint_path
from nightloom.functions.sql import string
from nightloom.operators.merge import union_by_name
from nightloom.operators.quality import get_valid_rows
from nightloom.operators.versions import (
    EXTRACT_DATE,
    get_latest_rows,
    list_distinct_dates,
    get_state_as_of,
)
from nightloom.plans.feed import Feed
from nightloom.plans.refresh import (
    create_missing_tables,
    load_backlog,
    load_daily,
    seed_table,
)
from nightloom.session import run_in_parallel
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.inputs import Inputs

TONIGHT = date(2024, 3, 31)
LAST_NIGHT = date(2024, 3, 30)
TWO_NIGHTS_AGO = date(2024, 3, 29)
NOW = run_start_epoch(TONIGHT)
# The current run's cursor, in epoch seconds and milliseconds, for a table loaded by the previous night's run.
CURSOR = next_cursor(run_start_epoch(LAST_NIGHT))
CURSOR_MS = CURSOR * 1000

# The columns of the wide order-line table that are included in reports.
WIDE_SUMMARY = "orderlineid orderid createdat updatedat status merchantid offerid marginpercentage finalprice".split()


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, new_checkpoint_path(spark, "warehouse"))


def get_order_state(
    inputs: Inputs, table: str, as_of_date: date | None = None
) -> DataFrame:
    """Return an order table's state as of a date (the latest by default), including duplicates."""
    return get_state_as_of(inputs.wide_table(table), KEYS[table], as_of_date)


def get_current_orders(inputs: Inputs, table: str, *columns: str) -> DataFrame:
    """Return the latest row per key of an order table, with only the key and the given columns."""
    key = KEYS[table]
    return get_latest_rows(
        inputs.table(table).select(key, EXTRACT_DATE, *columns), key
    ).drop(EXTRACT_DATE)


def split_base_and_delta(
    df: DataFrame, run_date_column: str = EXTRACT_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a base from earlier runs and a delta from the current run."""
    return df.filter(f"{run_date_column} < DATE'{TONIGHT}'"), df.filter(
        f"{run_date_column} >= DATE'{TONIGHT}'"
    )


def union_order_reports(build_report: Callable[[str, str], DataFrame]) -> DataFrame:
    """Union ``build_report(table, key)`` for the three order tables, prepending the table name as ``data_object``."""
    reports = {table: build_report(table, key) for table, key in KEYS.items()}
    return union_by_name(
        *[
            df.selectExpr(f"{string(table)} AS data_object", "*")
            for table, df in reports.items()
        ]
    )


def restore_orders(
    inputs: Inputs, warehouse: Warehouse, as_of_dates: Mapping[str, date]
) -> None:
    """Seed a warehouse with the state of each order table as of its given date."""

    def restore_table(table: str) -> None:
        seed_table(
            FEEDS[table], warehouse, get_order_state(inputs, table, as_of_dates[table])
        )

    run_in_parallel(inputs.spark, restore_table, as_of_dates)


def read_stored_versions(warehouse: Warehouse) -> DataFrame:
    """Return the key, extract date and change timestamps of every row in a warehouse's order tables."""

    def read_versions(table: str, key: str) -> DataFrame:
        return (
            warehouse.table(table)
            .read()
            .selectExpr(f"{key} AS row_key", EXTRACT_DATE, "createdat", "updatedat")
        )

    return union_order_reports(read_versions)


def load_all(feed: Feed, spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load every batch of a landed feed into a new warehouse, and read each of its tables back."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    source = feed.source
    if source.day_column:
        days = list_distinct_dates(source.fetch(inputs), source.day_column)
        load_daily(
            feed, inputs, warehouse, [day + timedelta(days=source.lag) for day in days]
        )
    else:
        load_backlog(feed, inputs, warehouse)
    create_missing_tables(feed, inputs, warehouse)
    return [table.read() for table in feed.tables(warehouse)]


def read_valid_records(feed: Feed, spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass schema validation from all batches of a landed feed, without loading them."""
    return get_valid_rows(feed.source.check(feed.source.fetch(Inputs(spark, data_dir))))


def pick(df: DataFrame, columns: str) -> DataFrame:
    """Select a whitespace-separated list of columns, aliasing each to the exact name given."""
    return df.selectExpr(*[f"{column} AS {column}" for column in columns.split()])


def sql_state(table: str, as_of_date: date | None = None) -> str:
    """Build a DuckDB subquery equivalent to :func:`get_order_state`."""
    where_clause = f"WHERE extract_date <= DATE '{as_of_date}'" if as_of_date else ""
    latest_date_expr = f"max(extract_date) OVER (PARTITION BY {KEYS[table]})"
    return f"(SELECT * FROM {table} {where_clause} QUALIFY extract_date = {latest_date_expr})"


def sql_latest(table: str, as_of_date: date | None = None) -> str:
    """Build a DuckDB subquery that deduplicates :func:`sql_state` to one row per key."""
    return f"(SELECT DISTINCT * FROM {sql_state(table, as_of_date)})"


def sql_upsert(base: str, delta: str, key: str) -> str:
    """Build a DuckDB subquery that upserts ``delta`` into ``base``."""
    return f"(SELECT b.* FROM {base} b ANTI JOIN {delta} d USING ({key}) UNION ALL SELECT * FROM {delta})"


def sql_past_marks(
    source: str, target: str, comparison: str = ">", overlap: int = 0
) -> str:
    """Build a DuckDB subquery for the ``source`` rows that are past the high-water marks of ``target``."""
    return f"""(
        SELECT r.* FROM {source} r, (SELECT max(createdat) AS created, max(updatedat) AS updated FROM {target})
        WHERE created IS NULL OR updated IS NULL
           OR createdat {comparison} created - {overlap} OR updatedat {comparison} updated - {overlap})"""


def sql_wide(lines: str, boms: str, extra_columns: Sequence[str] = ()) -> str:
    """Build a DuckDB subquery that selects ``WIDE_SUMMARY`` from lines ``l`` joined to bills of materials ``b``."""
    return f"""(
        SELECT orderlineid, l.orderid, l.createdat, l.updatedat, status, merchantid, offerid, marginpercentage,
               try_cast(trunc(finalprice) AS BIGINT) AS finalprice {"".join(f", {column}" for column in extra_columns)}
        FROM {lines} l JOIN {boms} b USING (productid))"""


def sql_replay(
    table: str, predicate: str = "createdat > cursor_ms OR updatedat > cursor_ms"
) -> str:
    """Build a DuckDB subquery that replays an order table's nightly loads, adding the run date as ``loaded_on``."""
    key = KEYS[table]
    return f"""(
        WITH runs AS (
            SELECT loaded_on,
                   coalesce(epoch_ms(lag(loaded_on) OVER (ORDER BY loaded_on) + TIME '00:01:50' - INTERVAL 330 MINUTE),
                            1420050590000) AS cursor_ms
            FROM (SELECT DISTINCT extract_date AS loaded_on FROM {table})),
        seen AS (
            SELECT * FROM {table} JOIN runs ON extract_date <= loaded_on
            QUALIFY extract_date = max(extract_date) OVER (PARTITION BY {key}, loaded_on))
        SELECT * EXCLUDE (cursor_ms) FROM seen WHERE {predicate}
        QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY {key}))"""


def sql_union_order_reports(build_report: Callable[[str, str], str]) -> str:
    """Build a DuckDB query equivalent to :func:`union_order_reports`."""
    queries = [
        f"SELECT '{table}' AS data_object, * FROM ({build_report(table, key)})"
        for table, key in KEYS.items()
    ]
    return " UNION ALL ".join(queries)


def sql_local_time(epoch_ms: str) -> str:
    """Build a DuckDB expression that converts epoch milliseconds to a local (IST) timestamp."""
    return f"(epoch_ms({epoch_ms}) + INTERVAL 330 MINUTE)"


def sql_local_text(epoch_ms: str) -> str:
    """Build a DuckDB expression that formats epoch milliseconds as a 12-hour local (IST) timestamp string."""
    return f"strftime({sql_local_time(epoch_ms)}, '%Y-%m-%d %I:%M:%S %p IST')"
