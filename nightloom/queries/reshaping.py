"""Queries that run each cleaning, reshaping and date function in isolation on the feed that needs it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType

from nightloom.analytics.commerce import normalize_gateway_responses
from nightloom.catalogue.documents import (
    ATTRIBUTIONS,
    CATEGORIES,
    GATEWAYS,
    MESSAGES,
    PAYMENTS,
)
from nightloom.catalogue.exports import APP_EVENT_NAMES, OFFER_ALIASES
from nightloom.catalogue.reports import AFFILIATES, CONVERSIONS, STORE_STATS
from nightloom.folders import new_checkpoint_path, materialize
from nightloom.functions import json_text, times, values
from nightloom.functions.readings import PARSED_COLUMN
from nightloom.operators import reshape
from nightloom.operators.conform import parse_lines
from nightloom.operators.properties import PROPERTIES, normalize_keys, property_names
from nightloom.queries.common import read_valid_records, pick, sql_local_text
from nightloom.session import rebalance_scan
from nightloom.sources.inputs import Inputs


def unwrap_object_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``$oid`` wrappers in the category JSON lines with plain strings."""
    lines = CATEGORIES.source.fetch(Inputs(spark, data_dir))
    return lines.selectExpr("line_id", f"{json_text.unwrap_object_ids('doc')} AS doc")


UNWRAP_OBJECT_IDS_SQL = r"""
    SELECT line_id, regexp_replace(doc, '\{\s*"\$oid"\s*:\s*("[^"]*")\s*\}', '\1', 'g') AS doc
    FROM document_dumps WHERE feed = 'category'
"""


def unwrap_long_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``$numberLong`` wrappers at any depth in the message JSON lines with plain numbers."""
    lines = MESSAGES.source.fetch(Inputs(spark, data_dir))
    return lines.selectExpr("line_id", f"{json_text.unwrap_longs('doc')} AS doc")


UNWRAP_LONG_NUMBERS_SQL = r"""
    SELECT line_id, regexp_replace(doc, '\{\s*"\$numberLong"\s*:\s*"(-?)0*(\d+(?:\.\d+)?)"\s*\}', '\1\2', 'g') AS doc
    FROM document_dumps WHERE feed = 'message'
"""


def repair_integral_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw status, such as ``2.0``, and the integer it is cast to."""
    parsed = parse_lines(rebalance_scan(MESSAGES.source.fetch(Inputs(spark, data_dir))))
    raw_statuses = parsed.selectExpr(
        "line_id",
        json_text.strip_markers(f"{PARSED_COLUMN}['lifeCycleStatus']")
        + " AS as_written",
    )
    return raw_statuses.selectExpr(
        "*", f"{values.strict_cast('as_written', LongType())} AS lifecyclestatus"
    )


def normalize_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per app event property, with its normalized key and string value."""
    events = normalize_keys(
        rebalance_scan(Inputs(spark, data_dir).table("app_event_lines")),
        APP_EVENT_NAMES,
    )
    properties = events.selectExpr("line_id", f"explode({PROPERTIES}) AS (name, value)")
    return properties.withColumn("value", expr(json_text.strip_markers("value")))


def resolve_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app event properties that key normalization drops, by rule or due to a name collision."""
    names = property_names(
        rebalance_scan(Inputs(spark, data_dir).table("app_event_lines")),
        APP_EVENT_NAMES,
        ["line_id"],
    )
    return names.filter("NOT kept").drop("kept")


def stringify_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad ids of attribution events as strings, whether they arrived as numbers or strings."""
    envelopes = read_valid_records(ATTRIBUTIONS, spark, data_dir)
    return envelopes.select(
        "line_id", "payload.ad", "payload.ad_id", "payload.adset_id"
    )


def parse_embedded_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each attribution envelope's JSON payload into columns, keeping its creation time (default 0)."""
    return reshape.expand_payload(
        read_valid_records(ATTRIBUTIONS, spark, data_dir), "payload", {"createdAt": 0}
    )


def local_time_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local event and click times of attribution events with their epoch equivalents."""
    events = read_valid_records(ATTRIBUTIONS, spark, data_dir).select(
        "line_id", "payload.event_time", "payload.click_time"
    )
    return reshape.add_epochs(events, ["event_time", "click_time"])


def split_by_discriminator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid payment responses from all dumps, each parsed with its gateway's schema."""
    responses = materialize(
        read_valid_records(PAYMENTS, spark, data_dir),
        new_checkpoint_path(spark, "payments"),
    )
    return normalize_gateway_responses(reshape.route(responses, GATEWAYS))


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway 2 responses, with empty response codes loaded as null and other empty strings preserved."""
    responses = reshape.route(read_valid_records(PAYMENTS, spark, data_dir), GATEWAYS)[
        "2"
    ]
    return responses.select(
        "line_id", "gatewayResponse.STATUS", "gatewayResponse.RESPCODE"
    )


def flatten_report_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items of all conversion responses into columns named by group and field."""
    return reshape.flatten_groups(
        read_valid_records(CONVERSIONS, spark, data_dir), ["Stat", "Offer", "Affiliate"]
    )


def explode_keyed_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all affiliate directory responses into one unwrapped row per entry, dropping the map keys."""
    return reshape.expand_payload(
        read_valid_records(AFFILIATES, spark, data_dir), "Affiliate"
    )


def stack_dimension_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all app-store statistics in long format, tagged with each source file's report and dimension."""
    return read_valid_records(STORE_STATS, spark, data_dir)


def flatten_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the deal dumps into one row per deal and offer. A deal without offers keeps one row."""
    offers = reshape.flatten_repeated(
        Inputs(spark, data_dir).table("deal_dumps"),
        "offers",
        OFFER_ALIASES,
        "offer_pos",
    )
    return pick(offers, "dealid extract_date offer_pos offerid offerstartat offerendat")


FLATTEN_REPEATED_SQL = """
    SELECT dealid, extract_date, offer_pos::INTEGER AS offer_pos, offers[offer_pos].offerid AS offerid,
           offers[offer_pos].startat AS offerstartat, offers[offer_pos].endat AS offerendat
    FROM (SELECT *, unnest(if(len(offers) > 0, generate_series(1, len(offers)), [NULL])) AS offer_pos FROM deal_dumps)
"""


def normalized_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's city with its trimmed, lowercased join key."""
    headers = Inputs(spark, data_dir).table("order_headers")
    return headers.selectExpr(
        "orderid",
        "extract_date",
        "city",
        f"{values.normalized_key('city')} AS city_key",
    )


NORMALIZED_KEY_SQL = "SELECT orderid, extract_date, city, lower(trim(city, ' ')) AS city_key FROM order_headers"


def epoch_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each task's start time to epoch milliseconds, a UTC date and a local 12-hour time string."""
    start_epoch = col("data_object_task_start_epoch")
    return (
        Inputs(spark, data_dir)
        .table("run_history")
        .select(
            "job_id",
            "data_object",
            "etl_task",
            times.scale_epoch(start_epoch, "ms").alias("start_ms"),
            times.epoch_to_date(start_epoch, "UTC").alias("utc_date"),
            times.format_epoch(start_epoch).alias("local_text"),
        )
    )


EPOCH_CONVERSIONS_SQL = f"""
    SELECT job_id, data_object, etl_task, data_object_task_start_epoch * 1000 AS start_ms,
           epoch_ms(start_ms)::DATE AS utc_date, {sql_local_text("start_ms")} AS local_text
    FROM run_history
"""


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day and month labels targeted by the run that fetched each file."""
    fetched_on = col("fetched_on")
    return (
        Inputs(spark, data_dir)
        .table("landed_files")
        .select(
            "file_id",
            times.day_label(fetched_on, 1).alias("day_minus_1"),
            times.day_label(fetched_on, 2).alias("day_minus_2"),
            times.month_label(fetched_on).alias("this_month"),
            times.month_label(fetched_on, 1).alias("last_month"),
        )
    )


PERIOD_LABELS_SQL = """
    SELECT file_id,
           strftime(fetched_on - 1, '%Y%m%d') AS day_minus_1, strftime(fetched_on - 2, '%Y%m%d') AS day_minus_2,
           strftime(fetched_on, '%Y%m') AS this_month, strftime(fetched_on - INTERVAL 1 MONTH, '%Y%m') AS last_month
    FROM landed_files
"""
