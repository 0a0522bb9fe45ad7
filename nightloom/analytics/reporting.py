"""Reporting tables derived from the loaded tables: app sessions and voucher transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    isnull,
    lag,
    max_by,
    min_by,
    struct,
    try_subtract,
)

from nightloom.operators.keys import aggregate_by
from nightloom.operators.ordering import with_global_rank


def user_sessions(events: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Sessionize events into one row per user and session. A session ends after more than ``max_gap`` seconds of inactivity.

    Events are pre-aggregated into time buckets too short to contain a session boundary. The window then processes
    at most one row per bucket, regardless of how many events a shared account has.
    """
    event = struct("event_time", "line_id", "event")
    bucket = expr(f"event_time DIV {max_gap} - int(event_time % {max_gap} < 0) AS slot")
    buckets = events.dropna(subset=["distinct_id", "event_time"]).groupBy(
        "distinct_id", bucket
    )
    buckets = buckets.agg(
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        count("*").alias("events"),
    )

    user_window = Window.partitionBy("distinct_id").orderBy("slot")
    is_same_session = (
        try_subtract("first.event_time", lag("last.event_time").over(user_window))
        <= max_gap
    )
    sessionized = buckets.withColumn(
        "session_no", count_if(~is_same_session.eqNullSafe(True)).over(user_window)
    )
    return sessionized.groupBy("distinct_id", "session_no").agg(
        F.min("first.event_time").alias("start_epoch"),
        F.max("last.event_time").alias("end_epoch"),
        F.sum("events").alias("event_count"),
        min_by("first.event", "slot").alias("first_event"),
        max_by("last.event", "slot").alias("last_event"),
    )


def voucher_transactions(
    lines: DataFrame,
    headers: DataFrame,
    boms: DataFrame,
    merchants: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Enrich each order line with its order, price, merchant and customer.

    Each lookup is deduplicated on its join key first, so no line is dropped or duplicated. Duplicates resolve
    to the latest bill of materials, and to the minimum value for merchant and customer documents.
    """
    latest_price = max_by(
        struct("merchantid", "dealid", "finalprice"), "orderbomid"
    ).alias("price")
    prices = aggregate_by(boms, "productid", latest_price).select(
        "productid", "price.*"
    )
    merchant_cities = merchants.selectExpr(
        "string(merchantId) AS merchantid", "redemptionAddress.cityTown"
    )
    birth_years = customers.selectExpr("customerId AS customerid", "dob.year")
    enriched_orders = _number_orders_per_customer(headers).join(
        aggregate_by(birth_years, "customerid", F.min("year").alias("birth_year")),
        "customerid",
        "left",
    )
    enriched_products = prices.join(
        aggregate_by(
            merchant_cities, "merchantid", F.min("cityTown").alias("merchant_city")
        ),
        "merchantid",
        "left",
    )
    return (
        lines.join(enriched_orders, "orderid", "left")
        .join(enriched_products, "productid", "left")
        .select(
            *[
                "orderlineid",
                "orderid",
                "createdat",
                "status",
                "customerid",
                "city",
                "order_no",
            ],
            *["merchantid", "dealid", "finalprice", "merchant_city", "birth_year"],
        )
    )


def _number_orders_per_customer(headers: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically, using a global rank to avoid a per-customer window."""
    ranked = with_global_rank(
        headers.withColumn("undated", isnull("createdat")),
        ["customerid", "undated", "createdat", "orderid"],
    )
    first_ranks = aggregate_by(
        ranked, "customerid", F.min("sort_rank").alias("first_rank")
    )
    with_first_rank = ranked.join(first_ranks, "customerid", "left")
    return with_first_rank.selectExpr(
        "orderid", "customerid", "city", "sort_rank - first_rank + 1 AS order_no"
    )
