"""Load queries for file-based feeds. Each applies all deliveries of one feed and returns the final tables."""

from pyspark.sql import DataFrame, SparkSession

from nightloom.catalogue import reports
from nightloom.operators.merge import union_by_name
from nightloom.plans.feed import Feed
from nightloom.queries.common import load_all
from nightloom.schema import as_struct


def _load_and_union_tables(feed: Feed, spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(*load_all(feed, spark, data_dir), fill_missing=True)


def _get_declared_columns(feed: Feed) -> list[str]:
    return as_struct(feed.source.schema).names


def wallets_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert credit wallets by id from nightly gzipped CSV deltas."""
    return _load_and_union_tables(reports.WALLETS, spark, data_dir).select(
        *_get_declared_columns(reports.WALLETS), "fetched_on"
    )


def inventory_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory as of the latest accepted full extract."""
    return _load_and_union_tables(reports.INVENTORY, spark, data_dir).select(
        *_get_declared_columns(reports.INVENTORY), "fetched_on"
    )


def mail_events_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped daily mail logs, decoding positional fields into named columns by event type."""
    return _load_and_union_tables(reports.MAIL_EVENTS, spark, data_dir).drop(
        "fetched_on"
    )


def mailing_lookup_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one snapshot of the zipped mailing lookup per day."""
    return _load_and_union_tables(reports.MAIL_LOOKUP, spark, data_dir).drop(
        "fetched_on"
    )


def ad_reports_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five daily ad report tables, each a union of the headerless files from all accounts."""
    df = _load_and_union_tables(reports.AD_REPORTS, spark, data_dir)
    return df.select(
        "report_type", "load_date", *_get_declared_columns(reports.AD_REPORTS)
    )


def uninstalls_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily uninstall reports with ragged rows. A refetched report overwrites its day, even if empty."""
    return _load_and_union_tables(reports.UNINSTALLS, spark, data_dir).drop(
        "fetched_on"
    )


def conversions_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily affiliate conversion responses as one typed row per item."""
    return _load_and_union_tables(reports.CONVERSIONS, spark, data_dir).drop(
        "fetched_on"
    )


def affiliates_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily, id-keyed affiliate directory as one typed row per entry."""
    return _load_and_union_tables(reports.AFFILIATES, spark, data_dir).drop(
        "fetched_on"
    )


def store_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four app-store statistics tables in long format, overwriting restated days per dimension."""
    df = _load_and_union_tables(reports.STORE_STATS, spark, data_dir)
    return df.select(
        "report",
        "dimension_name",
        *_get_declared_columns(reports.STORE_STATS),
        "fetched_on"
    )


def store_reviews_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load app reviews. Each run replaces all stored reviews whose submit time matches an incoming review."""
    return _load_and_union_tables(reports.STORE_REVIEWS, spark, data_dir).select(
        *_get_declared_columns(reports.STORE_REVIEWS), "fetched_on"
    )


def store_crashes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crash and hang tables. Each run replaces stored rows whose report time matches an incoming row."""
    df = _load_and_union_tables(reports.STORE_CRASHES, spark, data_dir)
    return df.select(
        "report", *_get_declared_columns(reports.STORE_CRASHES), "fetched_on"
    )
