"""Feed definitions for the typed nightly extracts from the app and the shop, and for the daily app analytics export."""

from pyspark.sql import DataFrame

from nightloom.operators.changes import filter_by_fields
from nightloom.operators.ordering import sort_rows
from nightloom.operators.properties import NameRules
from nightloom.operators.reshape import flatten_repeated
from nightloom.plans.feed import Feed
from nightloom.plans.rules import (
    ReplaceDay,
    ReplaceTail,
    ReplaceVersions,
    SnapshotThenReplace,
)
from nightloom.schema import DocumentSchema
from nightloom.sources.documents import EventExport, TypedExtract

LOCATION_PINGS = Feed(
    "location_pings", TypedExtract("location_pings"), ReplaceTail("time_ms")
)

# Offer fields are aliased to avoid name collisions with the deal's columns in the history table.
OFFER_ALIASES = {
    "issoldout": "isoffersoldout",
    "startat": "offerstartat",
    "endat": "offerendat",
    "expiresat": "offerexpiresat",
}


def live_deals(deals: DataFrame) -> DataFrame:
    """Return the deals that are published and not deleted."""
    return filter_by_fields(deals, {"ispublished": True, "isdeleted": False})


DEALS = Feed(
    "deal_dumps",
    TypedExtract("deal_dumps"),
    SnapshotThenReplace("offers", OFFER_ALIASES),
    transforms=(live_deals,),
)

SECTION_ORDER = ("layoutid", "version", "sortorder")


def ordered_sections(layouts: DataFrame) -> DataFrame:
    """Flatten layouts to one row per section, sorted in page order within each extract date."""
    return sort_rows(
        flatten_repeated(layouts, "sectiondefinitions"),
        ["extract_date", *SECTION_ORDER],
    )


PAGE_LAYOUTS = Feed(
    "page_layouts",
    TypedExtract("page_layouts", prepare=ordered_sections, keep_date=False),
    ReplaceVersions(("layoutid", "version")),
    full_dumps=True,
)

# Avoid name collisions: the tracker's `$city` normalizes to `city`, and its string `Duration` would clash with `duration`.
APP_EVENT_NAMES = NameRules(
    rename={"city": "src_city"}, drop={"Duration": r"[0-9]+\.[0-9]+"}
)

APP_EVENT_SCHEMA = DocumentSchema("""event STRING,
       properties STRUCT<time: BIGINT, distinct_id: STRING, src_city: STRING, city: STRING, model: STRING,
                         wifi: BOOLEAN, page_type: STRING, duration: DOUBLE, sub_cat: STRING, campaign_id: STRING,
                         search_string: STRING, Is_user_Logged_in: STRING>""")

APP_EVENTS = Feed(
    "app_event_lines",
    EventExport("app_event_lines", APP_EVENT_SCHEMA, APP_EVENT_NAMES, lag=1),
    ReplaceDay("drop_date"),
    budget=50,
)

EXPORT_FEEDS = (LOCATION_PINGS, DEALS, PAGE_LAYOUTS, APP_EVENTS)
