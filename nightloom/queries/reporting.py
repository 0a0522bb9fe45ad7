"""Queries for derived reporting tables and for feeds onboarded entirely through a declaration file."""

from pyspark.sql import DataFrame, SparkSession

from nightloom.analytics.reporting import user_sessions, voucher_transactions
from nightloom.catalogue.declared import FURTHER_FEEDS, read_feeds
from nightloom.catalogue.documents import CUSTOMERS, MERCHANTS
from nightloom.operators.merge import union_by_name
from nightloom.queries.common import get_current_orders, load_all, create_warehouse
from nightloom.queries.exports import app_events_daily_load
from nightloom.session import run_in_parallel
from nightloom.sources.inputs import Inputs


def _publish_and_read(table_name: str, df: DataFrame) -> DataFrame:
    table = create_warehouse(df.sparkSession).table(table_name)
    table.replace(df)
    return table.read()


def app_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's app events across all loaded days, splitting on gaps of more than 30 minutes."""
    return _publish_and_read(
        "app_user_sessions", user_sessions(app_events_daily_load(spark, data_dir))
    )


def voucher_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each voucher with order and price data from the order tables, plus its merchant and customer."""
    inputs = Inputs(spark, data_dir)
    (merchants,), (customers,) = run_in_parallel(
        spark, lambda feed: load_all(feed, spark, data_dir), [MERCHANTS, CUSTOMERS]
    )
    lines = get_current_orders(
        inputs, "order_lines", "orderid", "productid", "createdat", "status"
    )
    headers = get_current_orders(
        inputs, "order_headers", "customerid", "city", "createdat"
    )
    boms = get_current_orders(
        inputs, "order_boms", "productid", "merchantid", "dealid", "finalprice"
    )
    return _publish_and_read(
        "voucher_transactions",
        voucher_transactions(lines, headers, boms, merchants, customers),
    )


def declared_feeds_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily stock, page layout history and messages by medium using only their feed declarations."""
    feeds = read_feeds(FURTHER_FEEDS)
    (stock,), (layout_history, _), medium_dfs = run_in_parallel(
        spark,
        lambda name: load_all(feeds[name], spark, data_dir),
        ["stock_by_day", "layout", "medium"],
    )

    def to_common_schema(
        table_name: str, df: DataFrame, key_col: str, number_col: str, text_col: str
    ) -> DataFrame:
        select_exprs = (
            f"{key_col} AS row_key",
            f"{number_col} AS number_value",
            f"{text_col} AS text_value",
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name", "load_date", *select_exprs
        )

    return union_by_name(
        to_common_schema(
            "stock_by_day", stock, "inventory_id", "quantity", "discount_detail"
        ),
        to_common_schema(
            "layout_history", layout_history, "layoutid", "sectionid", "displayname"
        ),
        *[
            to_common_schema(
                f"medium_{route}", df, "_id", "lifeCycleStatus", "statusMessage"
            )
            for route, df in zip(feeds["medium"].rule.routes, medium_dfs, strict=True)
        ],
    )
