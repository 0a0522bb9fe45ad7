"""Load queries for location pings, deals, page layouts and app analytics events."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nightloom.analytics.dumps import property_inventory
from nightloom.catalogue.exports import (
    APP_EVENT_NAMES,
    APP_EVENTS,
    DEALS,
    LOCATION_PINGS,
    PAGE_LAYOUTS,
    SECTION_ORDER,
)
from nightloom.clock import FULL_LOAD_FLOOR
from nightloom.folders import new_checkpoint_path, materialize
from nightloom.functions.times import scale_epoch
from nightloom.operators.changes import filter_changed_since
from nightloom.operators.ordering import sort_rows, with_global_rank
from nightloom.operators.reshape import flatten_repeated
from nightloom.plans.refresh import load_backlog
from nightloom.plans.rules import Delta, ReplaceTail
from nightloom.queries.common import (
    CURSOR_MS,
    TONIGHT,
    load_all,
    create_warehouse,
    pick,
)
from nightloom.session import rebalance_scan
from nightloom.sinks.extracts import write_extract
from nightloom.sources.extracts import read_extract
from nightloom.sources.inputs import Inputs

_PING_DETAILS = (
    "metainfo.term",
    "metainfo.dealid",
    "get(geo.coordinates, 0) AS longitude",
    "get(geo.coordinates, 1) AS latitude",
)

# DuckDB subqueries that unnest layouts to one row per section `s` and deals to one row per offer `o`.
LAYOUT_SECTIONS = """
    (SELECT * EXCLUDE (sectiondefinitions), unnest(if(len(sectiondefinitions) > 0, sectiondefinitions, [NULL])) AS s
     FROM page_layouts)"""
DEAL_OFFERS = "(SELECT * EXCLUDE (offers), unnest(if(len(offers) > 0, offers, [NULL])) AS o FROM deal_dumps)"


def location_pings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load location pings, with each delta overwriting rows from its earliest timestamp onward."""
    (pings,) = load_all(LOCATION_PINGS, spark, data_dir)
    return pick(
        pings.selectExpr(
            "*",
            *_PING_DETAILS,
            "coalesce(array_size(metainfo.hotspotids), 0) AS hotspot_count",
        ),
        """customerid extract_date time_ms isusingapp actiontype term dealid hotspot_count longitude latitude
           hotspotentered hotspotleft distancefromhotspot""",
    )


LOCATION_PINGS_LOAD_SQL = """
    SELECT customerid, extract_date, time_ms, isusingapp, actiontype, metainfo.term, metainfo.dealid,
           coalesce(len(metainfo.hotspotids), 0)::INTEGER AS hotspot_count, geo.coordinates[1] AS longitude,
           geo.coordinates[2] AS latitude, hotspotentered, hotspotleft, distancefromhotspot
    FROM location_pings
    ANTI JOIN (SELECT extract_date AS night, min(time_ms) AS cutoff FROM location_pings GROUP BY night)
      ON night > extract_date AND (time_ms IS NULL OR time_ms >= cutoff)
"""


def replace_tail_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all location ping deltas followed by an empty one, preserving rows with null timestamps."""
    rule = ReplaceTail("time_ms", cutoffs=("earliest", "last_night"), keep_nulls=True)
    feed = replace(LOCATION_PINGS, rule=rule)
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    load_backlog(feed, inputs, warehouse)
    rule.write(
        feed.table(warehouse), Delta(feed.source.fetch(inputs).filter("false"), TONIGHT)
    )
    pings = feed.table(warehouse).read()
    return pick(
        pings,
        "customerid extract_date time_ms isusingapp actiontype hotspotentered distancefromhotspot",
    )


REPLACE_TAIL_KEEP_NULLS_SQL = f"""
    SELECT customerid, extract_date, time_ms, isusingapp, actiontype, hotspotentered, distancefromhotspot
    FROM location_pings
    ANTI JOIN (SELECT extract_date AS night,
                      coalesce(min(time_ms), epoch_ms(night - 1 + TIME '00:01:50' - INTERVAL 330 MINUTE)) AS cutoff
               FROM location_pings GROUP BY night)
      ON night > extract_date AND time_ms >= cutoff
    WHERE time_ms IS NULL OR time_ms < {CURSOR_MS}
"""


def document_extract_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip nested pings at or after ``FULL_LOAD_FLOOR`` through gzipped JSON Lines without data loss."""
    pings = Inputs(spark, data_dir).table("location_pings")
    extract_path = new_checkpoint_path(spark, "extract")
    write_extract(
        filter_changed_since(
            pings, {"time_ms": scale_epoch(FULL_LOAD_FLOOR, "ms")}, inclusive=True
        ),
        extract_path,
        "json",
    )
    loaded = read_extract(spark.read, extract_path, "json", pings.schema).selectExpr(
        "*",
        *_PING_DETAILS,
        "metainfo IS NOT NULL AS has_metainfo",
        "geo IS NOT NULL AS has_geo",
        "array_join(metainfo.hotspotids, ',') AS hotspot_ids",
    )
    return pick(
        loaded,
        """customerid extract_date time_ms isusingapp actiontype has_metainfo term dealid hotspot_ids has_geo
           longitude latitude""",
    )


DOCUMENT_EXTRACT_ROUND_TRIP_SQL = """
    SELECT customerid, extract_date, time_ms, isusingapp, actiontype, metainfo IS NOT NULL AS has_metainfo,
           metainfo.term, metainfo.dealid,
           CASE WHEN metainfo.hotspotids IS NOT NULL
                THEN coalesce(array_to_string(metainfo.hotspotids, ','), '') END AS hotspot_ids,
           geo IS NOT NULL AS has_geo, geo.coordinates[1] AS longitude, geo.coordinates[2] AS latitude
    FROM location_pings WHERE time_ms >= 1420050600000
"""


def page_layouts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all page layout versions as one row per section, overwriting redelivered versions."""
    (sections,) = load_all(PAGE_LAYOUTS, spark, data_dir)
    return pick(
        sections,
        """layoutid version sortorder sectionid sectiontype displayname visiblecount totalcount isprimaryspot
           category categorypermalink isactive platform isdefault""",
    )


PAGE_LAYOUTS_LOAD_SQL = f"""
    WITH sections AS (
        SELECT extract_date, layoutid, version, s.sortorder, s.sectionid, s.sectiontype, s.displayname, s.visiblecount,
               s.totalcount, s.isprimaryspot, s.category, s.categorypermalink, isactive, platform, isdefault
        FROM {LAYOUT_SECTIONS}),
    last_night AS (SELECT max(extract_date) FROM page_layouts)
    SELECT DISTINCT older.* EXCLUDE (extract_date) FROM sections older
    ANTI JOIN page_layouts later
      ON later.layoutid = older.layoutid AND later.version = older.version AND later.extract_date > older.extract_date
    WHERE older.extract_date < (FROM last_night)
    UNION ALL SELECT * EXCLUDE (extract_date) FROM sections WHERE extract_date = (FROM last_night)
"""


def layout_sections_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sections from all extracts by layout, version and position, and write them globally sorted."""
    sections = flatten_repeated(
        Inputs(spark, data_dir).table("page_layouts"), "sectiondefinitions"
    )
    projected = sections.select(
        *SECTION_ORDER, "extract_date", "sectionid", "sectiontype", "displayname"
    )
    ranked = sort_rows(with_global_rank(projected, SECTION_ORDER), ["sort_rank"])
    return materialize(ranked, new_checkpoint_path(spark, "sections"))


LAYOUT_SECTIONS_SORTED_SQL = f"""
    SELECT rank() OVER (ORDER BY layoutid NULLS FIRST, version NULLS FIRST, s.sortorder NULLS FIRST) AS sort_rank,
           layoutid, version, s.sortorder, extract_date, s.sectionid, s.sectiontype, s.displayname
    FROM {LAYOUT_SECTIONS}
"""


def deal_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot history from nightly refreshes of live deals, with one row per day, deal and offer."""
    history, _ = load_all(DEALS, spark, data_dir)
    return pick(
        history,
        """snapshot_date dealid soldcount offerid isoffersoldout offerstartat offerendat offerexpiresat isdeleted
           createdat updatedat dealvalidityenddate issoldout ispublished""",
    )


DEAL_SNAPSHOT_HISTORY_SQL = f"""
    SELECT snapshot_date, dealid, soldcount, o.offerid, o.issoldout AS isoffersoldout, o.startat AS offerstartat,
           o.endat AS offerendat, o.expiresat AS offerexpiresat, isdeleted, createdat, updatedat,
           dealvalidityenddate, issoldout, ispublished
    FROM {DEAL_OFFERS}
    JOIN (SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) - 1 AS snapshot_date
          FROM deal_dumps GROUP BY extract_date) USING (extract_date)
    WHERE ispublished AND NOT isdeleted AND snapshot_date IS NOT NULL
"""


def app_events_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load app events with normalized property names. Each accepted delivery overwrites that day's rows."""
    (events,) = load_all(APP_EVENTS, spark, data_dir)
    return pick(
        events.selectExpr("*", "properties.*", "properties.time AS event_time"),
        """line_id drop_date event event_time distinct_id src_city city model wifi page_type duration sub_cat
           campaign_id search_string is_user_logged_in""",
    )


def event_property_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw app event property name, its normalized name and how often it is retained after cleaning."""
    return property_inventory(
        rebalance_scan(Inputs(spark, data_dir).table("app_event_lines")),
        APP_EVENT_NAMES,
    )
