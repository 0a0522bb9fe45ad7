"""Reports on orders, deals, payments and mailings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from nightloom.functions.periods import Period, in_period
from nightloom.functions.times import epoch_to_date, millis_to_seconds
from nightloom.functions.values import strict_cast, truncate_to_long
from nightloom.operators.merge import union_by_name
from nightloom.operators.versions import EXTRACT_DATE, build_date_calendar

# Mail event type ids included in each engagement metric.
ENGAGEMENT_TYPES = {
    "send_count": (1, 2),
    "bounce_count": (3,),
    "open_count": (10,),
    "click_count": (20,),
    "transaction_count": (30,),
    "unsubscribe_count": (50,),
}

# The order reference and response code fields in each gateway's response.
GATEWAY_FIELDS = {
    "1": ("txnid", "error"),
    "2": ("ORDERID", "RESPCODE"),
    "3": ("orderid", "statuscode"),
}


def period_totals(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the order count and total price per period, by local creation date. Periods may overlap."""
    day = epoch_to_date(millis_to_seconds(col("createdat"))).alias("day")
    daily_totals = orders.groupBy(day).agg(
        expr("count(*) AS orders"), expr("sum(totalprice) AS price")
    )

    def sum_in_period(period: Period, column: str) -> Column:
        return coalesce(F.sum(when(in_period(col("day"), period), col(column))), lit(0))

    period_structs = [
        struct(
            lit(period.name).alias("period"),
            lit(period.first_day).cast("date").alias("first_day"),
            lit(period.last_day).cast("date").alias("last_day"),
            sum_in_period(period, "orders").alias("order_count"),
            sum_in_period(period, "price").alias("total_price"),
        )
        for period in periods
    ]
    return daily_totals.agg(array(*period_structs).alias("periods")).select(
        inline("periods")
    )


def compute_status_intervals(
    versions: DataFrame, key: str, status_column: str = "status"
) -> DataFrame:
    """Collapse each key's consecutive versions with the same status into intervals. The current one has a null ``valid_to``."""
    key_window = Window.partitionBy(key).orderBy(EXTRACT_DATE)
    numbered = (
        versions.select(key, EXTRACT_DATE, status_column)
        .distinct()
        .withColumns(
            {
                "place": row_number().over(key_window),
                "places": count("*").over(
                    key_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "continues": lag(status_column)
                .over(key_window)
                .eqNullSafe(col(status_column)),
            }
        )
    )
    return numbered.filter("place = 1 OR NOT continues").select(
        key,
        row_number().over(key_window).alias("spell_no"),
        status_column,
        col(EXTRACT_DATE).alias("valid_from"),
        lead(EXTRACT_DATE).over(key_window).alias("valid_to"),
        (
            coalesce(lead("place").over(key_window), col("places") + 1) - col("place")
        ).alias("version_count"),
    )


def offer_changes(dumps: DataFrame, live_deals: DataFrame) -> DataFrame:
    """Return the offers ``added``, ``removed``, ``sold_out`` or ``restocked`` between consecutive nightly dumps.

    ``live_deals`` is the live subset of ``dumps``. A dump without live deals still counts as a snapshot.
    """
    exploded = live_deals.selectExpr(EXTRACT_DATE, "dealid", "explode(offers) AS offer")
    offers = exploded.selectExpr(
        EXTRACT_DATE, "dealid", "offer.offerid", "offer.issoldout <=> true AS sold_out"
    ).dropna()
    # Each offer is the "after" state of its own date and the "before" state of the next.
    # The calendar has one row per extract date, so it is small enough to broadcast.
    offer_states = offers.join(
        broadcast(build_date_calendar(dumps)), EXTRACT_DATE
    ).selectExpr(
        "dealid",
        "offerid",
        f"""stack(2, {EXTRACT_DATE}, previous_date, NULL, sold_out, next_date, {EXTRACT_DATE}, sold_out, NULL)
            AS (night, previous_night, before, after)""",
    )
    state_pairs = offer_states.dropna(subset=["night", "previous_night"]).groupBy(
        "night", "dealid", "offerid", "previous_night"
    )
    change_type_expr = """CASE WHEN max(before) IS NULL THEN 'added'
                     WHEN max(after) IS NULL THEN 'removed'
                     WHEN max(after) > max(before) THEN 'sold_out'
                     WHEN max(after) < max(before) THEN 'restocked' END AS change_type"""
    changes = state_pairs.agg(expr(change_type_expr)).filter("change_type IS NOT NULL")
    return changes.withColumnsRenamed(
        {"night": EXTRACT_DATE, "previous_night": "previous_date"}
    )


def mailing_engagement(event_log: DataFrame, mailing_lookup: DataFrame) -> DataFrame:
    """Return deduplicated event counts and distinct openers per mailing, along with its latest name."""
    known_types = [code for codes in ENGAGEMENT_TYPES.values() for code in codes]
    events = event_log.filter(col("event_type_id").isin(known_types)).distinct()
    metric_conditions = {
        name: col("event_type_id").isin(list(codes))
        for name, codes in ENGAGEMENT_TYPES.items()
    }
    counts = events.groupBy("issueid").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ],
        count_distinct(when(metric_conditions["open_count"], col("uid"))).alias(
            "unique_openers"
        ),
    )
    sort_key = "struct(-unix_date(load_date), -unix_date(fetched_on), mailing_name IS NULL, mailing_name)"
    latest_names = mailing_lookup.groupBy("issueid").agg(
        expr(f"min({sort_key}).mailing_name AS mailing_name")
    )
    return counts.join(latest_names, "issueid", "left").select(
        "issueid", "mailing_name", *ENGAGEMENT_TYPES, "unique_openers"
    )


def normalize_gateway_responses(
    payments_by_gateway: Mapping[str, DataFrame],
) -> DataFrame:
    """Union all gateway responses into a common schema, with ``route``, ``order_ref`` and ``response_code`` as strings."""
    responses = [
        payments_by_gateway[mode].selectExpr(
            "line_id",
            f"'{mode}' AS route",
            "createdAt AS createdat",
            f"CAST(gatewayResponse.{order_field} AS STRING) AS order_ref",
            f"CAST(gatewayResponse.{code_field} AS STRING) AS response_code",
        )
        for mode, (order_field, code_field) in GATEWAY_FIELDS.items()
    ]
    return union_by_name(*responses)


def successful_payments(payments_by_gateway: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``orderid`` and ``amount`` of every payment confirmed by its gateway."""
    responses = {
        mode: df.select("gatewayResponse.*") for mode, df in payments_by_gateway.items()
    }
    cast_exprs = (
        f"{strict_cast('txnid', LongType())} AS orderid",
        f"{strict_cast('amount', DoubleType())} AS amount",
    )
    return union_by_name(
        responses["1"].filter("status = 'success'").selectExpr(*cast_exprs),
        responses["2"]
        .filter("STATUS = 'SUCCESS'")
        .selectExpr("ORDERID AS orderid", "TXNAMOUNT AS amount"),
        responses["3"].filter("statuscode = 0").select("orderid", "amount"),
    ).dropna()


def reconcile_payments(
    payments: DataFrame, orders: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare the amount paid for each order with the amount due, and classify the result in ``verdict``."""
    payment_totals = payments.groupBy("orderid").agg(
        expr("count(*) AS payment_count"), expr("sum(amount) AS paid_amount")
    )
    verdict_expr = f"""CASE WHEN is_known IS NULL THEN 'unknown_order'
                       WHEN payable IS NULL THEN 'unpriced'
                       WHEN abs(paid_amount - payable) < {tolerance}D THEN 'matched'
                       WHEN paid_amount > payable THEN 'overpaid'
                       ELSE 'underpaid' END AS verdict"""
    with_payable = payment_totals.join(
        orders.selectExpr("orderid", "payable", "true AS is_known"), "orderid", "left"
    )
    return with_payable.selectExpr(
        "orderid", "payment_count", "paid_amount", "payable", verdict_expr
    )


def merchant_daily_totals(lines: DataFrame, boms: DataFrame) -> DataFrame:
    """Return voucher counts, order counts and gross value per merchant and local order date, matching the wide table.

    Both sides are pre-aggregated, so a product with millions of lines contributes only a few rows to the join.
    """
    order_date = epoch_to_date(millis_to_seconds(col("createdat"))).alias("order_date")
    line_totals = lines.groupBy("productid", "orderid", order_date).agg(
        expr("count(*) AS vouchers"), expr("count_if(iscancelled = 't') AS cancelled")
    )
    bom_totals = boms.groupBy("productid", "merchantid").agg(
        expr("count(*) AS boms"),
        expr(f"sum(CAST({truncate_to_long('finalprice')} AS DECIMAL(28))) AS price"),
    )
    per_order = line_totals.join(bom_totals, "productid").groupBy(
        "merchantid", "order_date", "orderid"
    )
    per_order = per_order.agg(
        expr("sum(vouchers * boms) AS wide_rows"),
        expr("sum(vouchers) AS vouchers"),
        expr("sum(cancelled) AS cancelled"),
        expr("sum(vouchers * price) AS value"),
    )
    return per_order.groupBy("merchantid", "order_date").agg(
        expr("sum(wide_rows) AS wide_rows"),
        expr("sum(vouchers) AS voucher_count"),
        expr("sum(cancelled) AS cancelled_count"),
        expr("count(orderid) AS order_count"),
        expr("try_cast(coalesce(sum(value), 0) AS BIGINT) AS gross_value"),
    )
