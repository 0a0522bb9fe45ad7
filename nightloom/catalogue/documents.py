"""Feed definitions for the document collections, which are dumped nightly as JSON Lines."""

import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame

from nightloom.clock import FULL_LOAD_FLOOR
from nightloom.operators.changes import ChangeFilter
from nightloom.operators.reshape import add_epochs, expand_payload
from nightloom.plans.feed import Feed
from nightloom.plans.rules import (
    Append,
    Compact,
    Replace,
    ReplaceRoutes,
    ReplaceTail,
    WriteStrategy,
    Upsert,
)
from nightloom.schema import DocumentSchema, SchemaRoutes, Schema, read_schema_file
from nightloom.sinks.layouts import partition_by_id_range
from nightloom.sources.documents import DocumentDump


def _dump_feed(
    name: str, schema: DocumentSchema | Schema, write_strategy: WriteStrategy, **options
) -> Feed:
    document_schema = (
        schema if isinstance(schema, DocumentSchema) else DocumentSchema(schema)
    )
    return Feed(name, DocumentDump(name, document_schema), write_strategy, **options)


MERCHANTS = _dump_feed(
    "merchant",
    read_schema_file(Path(__file__).with_name("merchant_fields.json")),
    Replace(),
    budget=5000,
)

CUSTOMERS = _dump_feed(
    "customer",
    """customerId STRING, name STRING, gender STRING, dob STRUCT<day: BIGINT, month: BIGINT, year: BIGINT>,
       isDeleted BOOLEAN, createdAt BIGINT, lastModifiedAt BIGINT, deviceIds ARRAY<STRING>,
       addresses ARRAY<STRUCT<city: STRING, pincode: STRING, isPrimary: BOOLEAN>>""",
    Upsert(("customerId",)),
)

CATEGORIES = _dump_feed(
    "category",
    "_id STRING, name STRING, displayName STRING, path STRING, vertical STRING, sortOrder BIGINT, isActive BOOLEAN",
    Upsert(("_id",)),
    full_dumps=True,
)

OFFER_CHANGES = ChangeFilter(
    (
        "createdTime",
        "updateTime",
        "updateHistory.createdAt",
        "updateHistory.lastUpdatedAt",
    ),
    unit="s",
    inclusive=True,
)


def offers_since_floor(offers: DataFrame) -> DataFrame:
    """Keep offers with any timestamp at or after ``FULL_LOAD_FLOOR``, since offers are always read as a full load."""
    return OFFER_CHANGES.apply(offers, OFFER_CHANGES.marks_at(FULL_LOAD_FLOOR))


OFFERS = _dump_feed(
    "offer",
    """_id BIGINT, title STRING, createdTime BIGINT, updateTime BIGINT,
       updateHistory ARRAY<STRUCT<createdAt: BIGINT, lastUpdatedAt: BIGINT>>""",
    Upsert(("_id",)),
    transforms=(offers_since_floor,),
)

MESSAGES = _dump_feed(
    "message",
    """_id BIGINT, communicationId BIGINT, userId STRING, communicationMedium BIGINT, lifeCycleStatus BIGINT,
       statusMessage STRING, createdAt BIGINT, updatedAt BIGINT,
       smsWrapper STRUCT<content: STRING, messageId: BIGINT>""",
    Upsert(("_id",), layout=partition_by_id_range("_id", 100_000)),
    budget=100,
)

MESSAGE_STATUSES = _dump_feed(
    "message_status",
    "messageId BIGINT, lifeCycleStatus BIGINT, statusMessage STRING, createdAt BIGINT",
    ReplaceTail("createdAt", cutoffs=("cursor",)),
    budget=10,
)

FUNNEL_STATES = _dump_feed(
    "funnel_state",
    """cid BIGINT, createdAt BIGINT, updatedAt BIGINT, isInside BOOLEAN, currentTxNumber BIGINT,
       txActedUpon ARRAY<STRUCT<orderId: BIGINT, predictedAOV: DOUBLE, predictedCat: STRING>>""",
    Upsert(("cid",), null_key_as=0),
)

MERCHANT_EDITS = _dump_feed(
    "merchant_edit",
    """merchantId BIGINT, raisedOn BIGINT, raisedBy STRING, raisedFrom STRING, isRequestResolved BOOLEAN,
       resolvedOn BIGINT, changeRequest ARRAY<STRUCT<attribute: STRING, resolution: STRING>>""",
    Upsert(("merchantId", "raisedOn")),
)

CITY_VISITS = _dump_feed(
    "city_visit",
    """cid BIGINT NOT NULL, cityId BIGINT, cityName STRING, enteredAt BIGINT, lastChecked BIGINT,
       isUserLocationOn BOOLEAN""",
    Compact(("cid", "cityId", "cityName", "enteredAt"), "lastChecked"),
)

# Each payment gateway has its own response schema.
GATEWAYS = SchemaRoutes(
    by="paymentMode",
    field="gatewayResponse",
    schemas={
        "1": "txnid STRING, amount STRING, status STRING, error STRING, addedon TIMESTAMP",
        "2": "ORDERID BIGINT, TXNAMOUNT DOUBLE, STATUS STRING, RESPCODE BIGINT, TXNDATETIME TIMESTAMP, TXNDATE DATE",
        "3": "orderid BIGINT, amount DOUBLE, statuscode BIGINT, statusdescription STRING, txndate TIMESTAMP",
    },
)

PAYMENTS = _dump_feed(
    "payment",
    DocumentSchema(
        "paymentMode STRING, createdAt BIGINT, gatewayResponse STRUCT<>",
        blank_is_null=("gatewayResponse.RESPCODE",),
        routes=GATEWAYS,
    ),
    ReplaceRoutes(GATEWAYS),
)


def attribution_events(envelopes: DataFrame) -> DataFrame:
    """Flatten the event payloads and add epoch columns for their local timestamps. A missing ``createdAt`` or epoch becomes 0."""
    events = expand_payload(envelopes, "payload", defaults={"createdAt": 0})
    return add_epochs(
        events, ["event_time", "download_time", "install_time", "click_time"]
    )


ATTRIBUTIONS = _dump_feed(
    "attribution",
    DocumentSchema(
        """createdAt BIGINT,
           payload STRUCT<event_name: STRING, event_time: TIMESTAMP NOT NULL, download_time: TIMESTAMP,
                          install_time: TIMESTAMP, click_time: TIMESTAMP, media_source: STRING, ad: STRING,
                          ad_id: STRING, adset_id: STRING> NOT NULL""",
        embedded=("payload",),
    ),
    ReplaceTail("createdAt", cutoffs=("earliest", "cursor"), keep_nulls=True),
    transforms=(attribution_events,),
    changes=ChangeFilter(("createdAt",), inclusive=True),
    require_rows=True,
)

DOCUMENT_FEEDS = (
    MERCHANTS,
    CUSTOMERS,
    CATEGORIES,
    OFFERS,
    MESSAGES,
    MESSAGE_STATUSES,
    FUNNEL_STATES,
    MERCHANT_EDITS,
    CITY_VISITS,
    PAYMENTS,
    ATTRIBUTIONS,
)

DOCUMENT_SCHEMAS: Mapping[str, DocumentSchema] = {
    feed.name: feed.source.schema for feed in DOCUMENT_FEEDS
}
DOCUMENT_ERROR_BUDGETS: Mapping[str, int] = {
    feed.name: feed.budget for feed in DOCUMENT_FEEDS
}


def undeclared_feed(name: str) -> Feed:
    """Build a feed for a collection that has no schema yet. Its table only records which lines arrived on which date.

    The name comes from the data, so it is sanitized for use as a folder name.
    """
    sanitized_name = re.sub(
        r"\W", lambda match: f"_{ord(match[0]):x}_", name, flags=re.ASCII
    )
    return Feed(
        f"undeclared_{sanitized_name}", DocumentDump(name, DocumentSchema()), Append()
    )
