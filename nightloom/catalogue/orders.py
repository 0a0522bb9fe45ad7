"""Feeds for the three relational order tables, and the wide order-line table that joins two of them."""

from dataclasses import replace

from nightloom.functions.values import truncate_to_long
from nightloom.operators.changes import ChangeFilter
from nightloom.operators.join_view import JoinView
from nightloom.plans.feed import Feed
from nightloom.plans.rules import Upsert
from nightloom.plans.views import StoredView
from nightloom.sinks.layouts import partition_by_id_range
from nightloom.sources.relational import RelationalSource, VersionLog

KEYS = {
    "order_headers": "orderid",
    "order_lines": "orderlineid",
    "order_boms": "orderbomid",
}
CHANGE_TIMES = ("createdat", "updatedat")
CANCELLED = 7
# Number of ids per partition of an order table.
ID_RANGE_SIZE = 50_000

HEADER_SCHEMA = """
    orderid BIGINT NOT NULL, extract_date DATE NOT NULL, createdat BIGINT, updatedat BIGINT, updatedby STRING,
    customerid STRING, source STRING, city STRING, status BIGINT, totalprice BIGINT, creditsrequested BIGINT,
    payable BIGINT, promocode STRING, ispaid STRING, iscancelled STRING, paidat BIGINT, buyinglat DOUBLE,
    buyinglong DOUBLE, isexternalmerchant BOOLEAN, parentorderid BIGINT, customercomments STRING
"""

LINE_SCHEMA = """
    orderlineid BIGINT NOT NULL, extract_date DATE NOT NULL, orderid BIGINT, productid BIGINT, createdat BIGINT,
    createdby STRING, updatedat BIGINT, updatedby STRING, status BIGINT, paymentstatus BIGINT, vouchercode STRING,
    voucherid BIGINT, voucherurl STRING, voucherstatus STRING, redemptionbyid STRING, redemptionbyemail STRING,
    redemptionbyname STRING, redemptionbyrole STRING, redemptiontype STRING, redemptiondate BIGINT,
    redemptionlat DOUBLE, redemptionlong DOUBLE, merchantcode STRING, bookingrequestid STRING,
    cancellationpolicyid BIGINT, workflowtype STRING, purchasedetailsitem STRING, validfrom BIGINT,
    expiresat BIGINT, paidat BIGINT, bookedat BIGINT, acceptedat BIGINT, cancellationrequestedat BIGINT,
    cancelledat BIGINT, expiredat BIGINT, closedat BIGINT, ispaid STRING, isbooked STRING, iscancelled STRING,
    isopen STRING, iscancellable STRING, isautoredeem STRING, isconfirmationrequired STRING,
    isshippingrequired STRING, isvoucherrequired STRING, ismerchantcoderequired STRING
"""

BOM_SCHEMA = """
    orderbomid BIGINT NOT NULL, extract_date DATE NOT NULL, orderid BIGINT NOT NULL, productid BIGINT NOT NULL,
    createdat BIGINT, createdby STRING, updatedat BIGINT, updatedby STRING, dealid STRING, offerid STRING,
    merchantid STRING, merchantname STRING, categoryid STRING, vertical STRING, quantity BIGINT, unitprice DOUBLE,
    finalprice DOUBLE, marginpercentage DOUBLE, flatcommission BIGINT, cashbackamount BIGINT, paymenttermid BIGINT,
    paymentterms STRING, ispaidtomerchant STRING, partnernumber STRING, bookingdate DATE, bookingtimeslot BIGINT,
    imageurl STRING, title STRING, offertitle STRING, offerdescription STRING, productshortdesc STRING,
    highlightsection STRING, whatyouget STRING, fineprint STRING, exclusions STRING, menu STRING,
    termsandconditions STRING
"""


def _order_feed(table: str, schema: str) -> Feed:
    key = KEYS[table]
    source = RelationalSource(
        VersionLog(table, key), schema, ChangeFilter(CHANGE_TIMES)
    )
    return Feed(
        table, source, Upsert((key,), layout=partition_by_id_range(key, ID_RANGE_SIZE))
    )


ORDER_HEADERS = _order_feed("order_headers", HEADER_SCHEMA)
ORDER_LINES = _order_feed("order_lines", LINE_SCHEMA)
ORDER_BOMS = _order_feed("order_boms", BOM_SCHEMA)
ORDER_FEEDS = (ORDER_HEADERS, ORDER_LINES, ORDER_BOMS)

# The latest cancelled version of every order that was ever extracted with that status.
CANCELLED_ORDERS = replace(ORDER_HEADERS, name="cancelled_orders").with_source(
    changes=ChangeFilter(("updatedat",), where=f"status = {CANCELLED}"), as_csv=False
)

# Variant of the order-line feed that also reads rows with a null creation time on every run.
LINES_WITH_UNDATED = replace(
    ORDER_LINES, name="order_lines_with_undated", stamp="loaded_on"
).with_source(changes=ChangeFilter(CHANGE_TIMES, or_null="createdat"), as_csv=False)

# The 80 columns of the order-line table before it was split in two, in the order downstream consumers expect.
LEGACY_COLUMNS = """
    orderlineid cancellationpolicies cda createdat createdby endat expiresat finalprice fineprint highlightsection
    imageurl iscancellable isconfirmationrequired isshippingrequired isvoucherrequired marginpercentage merchantid
    merchantname offerid offertitle orderid partnernumber paymentterms productshortdesc quantity redemptionbyid
    redemptionbyemail redemptionbyname redemptionbyrole redemptiondate status title unitprice updatedat updatedby
    validfrom vertical vouchercode voucherid voucherstatus voucherurl whatyouget offerdescription
    paymenttermbreackage paymenttermfrequency paymenttermtrigger paymenttermtype bookingrequestid paymentnumber
    paymentstatus bookedat paidat cancelledat closedat isbooked iscancelled isopen ispaid ismerchantcoderequired
    isautoredeem merchantcode redemptionlat redemptionlong bookingdate bookingtimeslot cancellationpolicyid
    paymenttermid senttoaps dealid categoryid flatcommission exclusions menu termsandconditions expiredat acceptedat
    ispaidtomerchant cashbackamount workflowtype cancellationrequestedat
""".split()

# Legacy string columns that no longer exist in any source, and shared columns taken from the line side of the join.
_DEPRECATED_STRING_COLUMNS = """
    cancellationpolicies cda paymenttermbreackage paymenttermfrequency paymenttermtrigger paymenttermtype
    paymentnumber senttoaps
""".split()
_LINE_COLUMNS = ("createdat", "createdby", "orderid", "updatedat", "updatedby")

_LEGACY_EXPRESSIONS = {
    **dict.fromkeys(_DEPRECATED_STRING_COLUMNS, "CAST(NULL AS STRING)"),
    **{column: f"line.{column}" for column in _LINE_COLUMNS},
    "endat": "CAST(NULL AS BIGINT)",
    "finalprice": truncate_to_long("finalprice"),
    "unitprice": truncate_to_long("unitprice"),
    "bookingdate": "CAST(bookingdate AS STRING)",
}
LEGACY_LAYOUT = tuple(
    f"{_LEGACY_EXPRESSIONS.get(column, column)} AS {column}"
    for column in LEGACY_COLUMNS
)

WIDE_ORDER_LINES = StoredView(
    name="wide_order_lines",
    lines=ORDER_LINES.name,
    details=ORDER_BOMS.name,
    join=JoinView(
        on="productid", key="orderlineid", columns=LEGACY_LAYOUT, cursors=CHANGE_TIMES
    ),
    layout=partition_by_id_range("orderlineid", ID_RANGE_SIZE),
)

# The replica's wide table predates the last legacy column.
REPLICA_WIDE_ORDER_LINES = replace(
    WIDE_ORDER_LINES, join=replace(WIDE_ORDER_LINES.join, columns=LEGACY_LAYOUT[:-1])
)

# Variant of the wide table that also picks up late-arriving or corrected bills of materials.
TWO_SIDED_WIDE_ORDER_LINES = replace(
    WIDE_ORDER_LINES, join=replace(WIDE_ORDER_LINES.join, detail_cursors=CHANGE_TIMES)
)
