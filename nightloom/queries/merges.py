"""One query per merge strategy, each applying the current delta to a base table built from previous loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightloom.catalogue.documents import CITY_VISITS, FUNNEL_STATES, MERCHANT_EDITS
from nightloom.catalogue.exports import OFFER_ALIASES, live_deals
from nightloom.catalogue.orders import CHANGE_TIMES, WIDE_ORDER_LINES
from nightloom.catalogue.reports import STORE_REVIEWS, STORE_STATS
from nightloom.folders import new_checkpoint_path, materialize, materialize_measured
from nightloom.operators import merge
from nightloom.operators.changes import filter_changed_since
from nightloom.operators.keys import key_size_sql
from nightloom.operators.quality import get_valid_rows
from nightloom.operators.reshape import flatten_repeated
from nightloom.plans.feed import Feed
from nightloom.plans.load import load
from nightloom.plans.refresh import create_missing_tables
from nightloom.queries.common import (
    CURSOR_MS,
    LAST_NIGHT,
    TONIGHT,
    split_base_and_delta,
    read_valid_records,
    create_warehouse,
    get_order_state,
    sql_past_marks,
    sql_state,
    sql_upsert,
)
from nightloom.queries.exports import DEAL_OFFERS, LAYOUT_SECTIONS
from nightloom.queries.filters import CHANGED_SINCE_STRICT_SQL, sql_legacy_layout
from nightloom.sources.inputs import Inputs


def _load_base_and_delta(
    feed: Feed, spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load a feed's previous deliveries and return the union of its tables and the current delta's valid records."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    source = feed.source
    raw_base, raw_delta = split_base_and_delta(
        source.fetch(inputs), source.night_column
    )
    load(feed, raw_base, warehouse)
    create_missing_tables(feed, inputs, warehouse)
    base = merge.union_by_name(
        *[table.read() for table in feed.tables(warehouse)], fill_missing=True
    )
    return base, materialize(
        get_valid_rows(source.check(raw_delta)).select(*base.columns),
        new_checkpoint_path(spark, feed.name),
    )


def _split_ping_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_base_and_delta(Inputs(spark, data_dir).table("location_pings"))


def _sql_pings(keep_condition: str) -> str:
    return f"""
        SELECT * EXCLUDE (earliest)
        FROM location_pings, (SELECT min(time_ms) AS earliest FROM location_pings WHERE extract_date >= '{TONIGHT}')
        WHERE extract_date >= '{TONIGHT}' OR {keep_condition}"""


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows changed since the cursor into the previous night's order headers."""
    inputs = Inputs(spark, data_dir)
    delta = filter_changed_since(
        get_order_state(inputs, "order_headers"), dict.fromkeys(CHANGE_TIMES, CURSOR_MS)
    )
    key_bytes_expr = expr(f"coalesce(sum({key_size_sql(['orderid'])}), 0) AS key_bytes")
    delta, metrics = materialize_measured(
        delta, new_checkpoint_path(spark, "delta"), [key_bytes_expr]
    )
    return merge.upsert(
        get_order_state(inputs, "order_headers", LAST_NIGHT),
        delta,
        ["orderid"],
        **metrics,
    )


UPSERT_BY_KEY_SQL = f"""
    WITH delta AS ({CHANGED_SINCE_STRICT_SQL})
    SELECT * FROM {sql_upsert(sql_state("order_headers", LAST_NIGHT), "delta", "orderid")}
"""


def upsert_nullable_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert funnel states by customer ID. A delta row with a null ID replaces the row for customer 0."""
    states, delta = _load_base_and_delta(FUNNEL_STATES, spark, data_dir)
    return merge.upsert(states, delta, ["cid"], null_key_as=0)


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edit requests by merchant ID and request time."""
    edits, delta = _load_base_and_delta(MERCHANT_EDITS, spark, data_dir)
    return merge.upsert(edits, delta, ["merchantId", "raisedOn"])


def replace_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reviews, replacing all existing rows with the same app and submission time."""
    reviews, delta = _load_base_and_delta(STORE_REVIEWS, spark, data_dir)
    return merge.upsert(reviews, delta, ["package_name", "submitted"])


def replace_dimension_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert store statistics, replacing restated rows by report, dimension and day."""
    stats, delta = _load_base_and_delta(STORE_STATS, spark, data_dir)
    return merge.upsert(stats, delta, ["report", *STORE_STATS.rule.keys])


def replace_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate existing layout sections and replace the layout versions present in the delta."""
    sections = flatten_repeated(
        Inputs(spark, data_dir).table("page_layouts"), "sectiondefinitions"
    )
    base, delta = (df.drop("extract_date") for df in split_base_and_delta(sections))
    return merge.replace_versions(base, delta, ["layoutid", "version"])


_SECTIONS = f"* EXCLUDE (extract_date, s), s.* FROM {LAYOUT_SECTIONS}"

REPLACE_VERSIONS_SQL = f"""
    WITH earlier AS (SELECT DISTINCT {_SECTIONS} WHERE extract_date < '{TONIGHT}'),
    delta AS (SELECT {_SECTIONS} WHERE extract_date >= '{TONIGHT}')
    SELECT * FROM {sql_upsert("earlier", "delta", "layoutid, version")}
"""


def replace_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep existing pings before the cursor and append the delta."""
    return merge.replace_tail(*_split_ping_log(spark, data_dir), "time_ms", CURSOR_MS)


REPLACE_SINCE_CUTOFF_SQL = _sql_pings(f"time_ms < {CURSOR_MS}")


def replace_since_delta_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep existing pings before the delta's earliest timestamp and append the delta."""
    return merge.replace_tail(*_split_ping_log(spark, data_dir), "time_ms")


REPLACE_SINCE_DELTA_MIN_SQL = _sql_pings(
    "time_ms < earliest OR time_ms IS NOT NULL AND earliest IS NULL"
)


def replace_since_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace pings from the delta's earliest timestamp (or the cursor if it has none), keeping null timestamps."""
    return merge.replace_tail(
        *_split_ping_log(spark, data_dir),
        "time_ms",
        fallback=CURSOR_MS,
        keep_nulls=True,
    )


REPLACE_SINCE_KEEP_NULLS_SQL = _sql_pings(
    f"time_ms IS NULL OR time_ms < coalesce(earliest, {CURSOR_MS})"
)


def append_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delta to existing city visits and deduplicate, keeping the latest check time per visit."""
    visits, delta = split_base_and_delta(
        read_valid_records(CITY_VISITS, spark, data_dir)
    )
    return merge.compact(visits, delta, CITY_VISITS.rule.keys, CITY_VISITS.rule.time)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot archived by the current refresh: the previous night's live deals, one row per offer."""
    previous_deals = live_deals(
        Inputs(spark, data_dir)
        .table("deal_dumps")
        .filter(f"extract_date = DATE'{LAST_NIGHT}'")
    )
    return merge.build_snapshot(previous_deals, "offers", OFFER_ALIASES, LAST_NIGHT)


SNAPSHOT_HISTORY_SQL = f"""
    SELECT extract_date AS snapshot_date, * EXCLUDE (o), o.offerid, o.issoldout AS isoffersoldout,
           o.startat AS offerstartat, o.endat AS offerendat, o.expiresat AS offerexpiresat
    FROM {DEAL_OFFERS} WHERE extract_date = '{LAST_NIGHT}' AND ispublished AND NOT isdeleted
"""


def refresh_join_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the previous night's wide order-line table by rejoining changed lines, and return all 80 columns."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    view = WIDE_ORDER_LINES
    source_tables = view.lines, view.details
    view.rebuild(
        warehouse,
        *[get_order_state(inputs, table, LAST_NIGHT) for table in source_tables],
    )
    view.refresh_from(
        warehouse, *[get_order_state(inputs, table) for table in source_tables]
    )
    return warehouse.table(view.name).read()


def sql_refreshed_view(build_date: date, *refresh_dates: date | None) -> str:
    """Return a DuckDB subquery for the wide table built on ``build_date`` and refreshed on ``refresh_dates``."""
    view = sql_legacy_layout(
        sql_state("order_lines", build_date), sql_state("order_boms", build_date)
    )
    for step, refresh_date in enumerate(refresh_dates):
        view = f"""(
            WITH stored{step} AS {view},
            changed{step} AS {sql_past_marks(sql_state("order_lines", refresh_date), f"stored{step}", ">=", 100)},
            delta{step} AS {sql_legacy_layout(f"changed{step}", sql_state("order_boms", refresh_date))}
            SELECT * FROM {sql_upsert(f"stored{step}", f"delta{step}", "orderlineid")})"""
    return view


REFRESH_JOIN_VIEW_SQL = f"SELECT * FROM {sql_refreshed_view(LAST_NIGHT, None)}"
