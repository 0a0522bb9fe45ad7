"""Feeds for files from external systems: table extracts, mail logs, ad and affiliate reports, app-store reports."""

from functools import partial

from pyspark.sql import DataFrame

from nightloom.functions.values import normalized_key
from nightloom.operators.reshape import (
    EventLayout,
    EventType,
    decode_events,
    expand_payload,
    flatten_groups,
)
from nightloom.plans.feed import Feed
from nightloom.plans.rules import Replace, ReplaceDay, Upsert
from nightloom.schema import DocumentSchema
from nightloom.sinks.layouts import partition_by_id_range
from nightloom.sources.files import ApiResponses, CsvFiles
from nightloom.sources.unpack import CsvFormat

WALLETS = Feed(
    "wallet",
    CsvFiles(
        feed="wallet",
        names="wallet_{shard}.csv.gz",
        format=CsvFormat("gzip"),
        schema="""subwalletid BIGINT NOT NULL, credits BIGINT, userid STRING, usertype STRING, expiresat BIGINT,
                  redeemlimit BIGINT, subwallettype STRING, createdat BIGINT, createdby STRING,
                  lastupdatedat BIGINT, lastupdatedby STRING""",
    ),
    Upsert(("subwalletid",), layout=partition_by_id_range("subwalletid", 100_000)),
)

INVENTORY = Feed(
    "inventory",
    CsvFiles(
        feed="inventory",
        names="inventory_{shard}.csv.gz",
        format=CsvFormat("gzip"),
        schema="""inventory_id BIGINT, booked_qty BIGINT, stock_date STRING, is_active STRING, item_key BIGINT,
                  quantity BIGINT, price BIGINT, discount_detail STRING""",
    ),
    Replace(),
)

MAIL_LOG_SCHEMA = """
    event_type_id BIGINT NOT NULL, event_ts STRING, issueid STRING, uid STRING, resultcode_ip STRING,
    mimetype_part STRING, email_redirect STRING, sendtime_url STRING, eid_clicktime STRING, txid STRING,
    amount STRING, items_val2 STRING, val3 STRING, val4 STRING
"""

# The mail provider's event types and the columns each populates. Five log columns hold one of two fields,
# depending on the event type.
_SEND_FIELDS = ("resultcode", "mimetype", "email")
_OPEN_FIELDS = ("ip", "part")
_CLICK_FIELDS = (*_OPEN_FIELDS, "redirect", "url")
_PURCHASE_FIELDS = ("txid", "amount", "items_val2", "val3", "val4")
MAIL_EVENT_LAYOUT = EventLayout(
    type_column="event_type_id",
    types={
        1: EventType("Bulk Mail Send Events", _SEND_FIELDS),
        2: EventType(
            "Event Based Mail Send Events", (*_SEND_FIELDS, "sendtime", "eid")
        ),
        3: EventType("Bulk Mail Bounce Events", ("resultcode",)),
        10: EventType("Open Events", _OPEN_FIELDS),
        20: EventType("Click Events", _CLICK_FIELDS),
        30: EventType(
            "Transaction Events", (*_CLICK_FIELDS, "clicktime", *_PURCHASE_FIELDS)
        ),
        50: EventType("Unsubscribe Events"),
    },
    common=("event_ts", "issueid", "uid"),
    slots={
        "resultcode": "resultcode_ip",
        "ip": "resultcode_ip",
        "mimetype": "mimetype_part",
        "part": "mimetype_part",
        "email": "email_redirect",
        "redirect": "email_redirect",
        "sendtime": "sendtime_url",
        "url": "sendtime_url",
        "eid": "eid_clicktime",
        "clicktime": "eid_clicktime",
        **{column: column for column in _PURCHASE_FIELDS},
    },
    filler="<Not Applicable>",
)

MAIL_EVENTS = Feed(
    "mail_events",
    CsvFiles(
        feed="mail_events",
        names="data_{day}_{shard}.dat.zip",
        format=CsvFormat("zip", header=False),
        schema=MAIL_LOG_SCHEMA,
        lag=2,
    ),
    ReplaceDay(),
    transforms=(
        partial(
            decode_events, layout=MAIL_EVENT_LAYOUT, carry=("fetched_on", "load_date")
        ),
    ),
)

MAIL_LOOKUP = Feed(
    "mail_lookup",
    CsvFiles(
        feed="mail_lookup",
        names="keys_{day}_{shard}.dat.zip",
        format=CsvFormat("zip"),
        schema="""issueid STRING, issuename STRING, timesent BIGINT, mailing_id BIGINT, subject STRING,
                  mailing_name STRING""",
        lag=2,
    ),
    ReplaceDay(),
)

UNINSTALLS = Feed(
    "uninstalls",
    CsvFiles(
        feed="uninstalls",
        names="uninstalls_{day}_{shard}.csv",
        schema="""deviceid STRING, os STRING, app_version STRING, userid STRING, install_date STRING,
                  uninstall_date STRING, campaign STRING, last_event STRING""",
        lag=2,
    ),
    ReplaceDay(),
    budget=50,
)

# The fields requested for each ad report type. The files have no header, so field order matters.
_AD_GROUP_FIELDS = (
    "account",
    "group_id",
    "campaign_id",
    "campaign",
    "clicks",
    "conversions",
    "cost",
)
AD_REPORT_FIELDS = {
    "account": ("account", "clicks", "conversions", "cost", "ctr", "impressions"),
    "campaign": (
        "account",
        "campaign_id",
        "campaign",
        "clicks",
        "conversions",
        "cost",
        "ctr",
        "impressions",
    ),
    "adgroup": (*_AD_GROUP_FIELDS, "ctr", "impressions"),
    "ad": (*_AD_GROUP_FIELDS, "ctr", "item_text", "item_id", "impressions"),
    "keywords": (*_AD_GROUP_FIELDS, "item_text", "ctr", "item_id", "impressions"),
}

AD_REPORTS = Feed(
    "ad_report",
    CsvFiles(
        feed="ad_report",
        names="{report}_{day}_{shard}.csv",
        format=CsvFormat(header=False),
        schema="""account STRING, group_id STRING, campaign_id STRING, campaign STRING, item_id STRING,
                  item_text STRING, clicks STRING, conversions STRING, cost STRING, ctr STRING, impressions STRING""",
        reports=AD_REPORT_FIELDS,
        report_column="report_type",
        lag=1,
    ),
    ReplaceDay(),
)

CONVERSIONS = Feed(
    "conversions",
    ApiResponses(
        feed="conversions",
        names="conversions_{day}_{shard}.json",
        path="response.data.data",
        schema=DocumentSchema(
            """Stat STRUCT<id: STRING, affiliate_id: STRING, status: STRING, payout: DOUBLE, sale_amount: DOUBLE,
                           datetime: TIMESTAMP>,
               Offer STRUCT<name: STRING>, Affiliate STRUCT<company: STRING>"""
        ),
        lag=1,
    ),
    ReplaceDay(),
    budget=50,
    transforms=(partial(flatten_groups, groups=("Stat", "Offer", "Affiliate")),),
)


def affiliate_rows(entries: DataFrame) -> DataFrame:
    """Flatten each entry's ``Affiliate`` struct and rename its ``id`` to ``affiliate_id``."""
    return expand_payload(entries, "Affiliate").withColumnRenamed("id", "affiliate_id")


AFFILIATES = Feed(
    "affiliates",
    ApiResponses(
        feed="affiliates",
        names="affiliates_{day}_{shard}.json",
        path="response.data",
        keyed=True,
        schema=DocumentSchema(
            """Affiliate STRUCT<id: BIGINT, company: STRING, status: STRING, fraud_profile_score: BIGINT,
                                referral_id: BIGINT, date_added: TIMESTAMP>"""
        ),
        lag=1,
    ),
    ReplaceDay(),
    budget=50,
    transforms=(affiliate_rows,),
)

_STORE_FORMAT = CsvFormat(encoding="utf-16")
_STAT_FIELDS = ("stat_date", "package_name", "dimension_value", "metric_1", "metric_2")
_PUSH_FIELDS = (
    "stat_date",
    "package_name",
    "sender_id",
    "dimension_value",
    "metric_1",
    "metric_2",
)

STORE_STATS = Feed(
    "store_stats",
    CsvFiles(
        feed="store_stats",
        names="{report}_{app}_{month}_{dimension}.csv",
        format=_STORE_FORMAT,
        schema="""stat_date DATE NOT NULL, package_name STRING NOT NULL, sender_id BIGINT, dimension_value STRING,
                  metric_1 STRING, metric_2 STRING""",
        reports={
            "crashes": _STAT_FIELDS,
            "push": _PUSH_FIELDS,
            "installs": _STAT_FIELDS,
            "ratings": _STAT_FIELDS,
        },
        report_column="report",
        overview_lacks="dimension_value",
    ),
    Upsert((normalized_key("dimension_name"), "stat_date")),
    full_dumps=True,
)

STORE_REVIEWS = Feed(
    "store_reviews",
    CsvFiles(
        feed="store_reviews",
        names="reviews_{app}_{month}.csv",
        format=_STORE_FORMAT,
        schema="""package_name STRING NOT NULL, device STRING, submitted STRING, submitted_millis BIGINT,
                  star_rating BIGINT, review_text STRING""",
    ),
    Upsert(("submitted",)),
)

_CRASH_FIELDS = (
    "package_name",
    "reported",
    "reported_millis",
    "device",
    "app_version",
    "detail",
)

STORE_CRASHES = Feed(
    "store_crashes",
    CsvFiles(
        feed="store_crashes",
        names="{report}_{app}_{month}.csv",
        format=_STORE_FORMAT,
        schema="""package_name STRING NOT NULL, reported STRING, reported_millis BIGINT, device STRING,
                  app_version STRING, detail STRING""",
        reports={"crashes": _CRASH_FIELDS, "hangs": _CRASH_FIELDS},
        report_column="report",
    ),
    Upsert(("reported",)),
)

REPORT_FEEDS = (
    WALLETS,
    INVENTORY,
    MAIL_EVENTS,
    MAIL_LOOKUP,
    UNINSTALLS,
    AD_REPORTS,
    CONVERSIONS,
    AFFILIATES,
    STORE_STATS,
    STORE_REVIEWS,
    STORE_CRASHES,
)
