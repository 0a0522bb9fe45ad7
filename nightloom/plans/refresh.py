"""Entry points for refreshing a single feed's tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nightloom.clock import FULL_LOAD_FLOOR, next_cursor, latest_run_date
from nightloom.folders import staging_folder
from nightloom.operators.changes import CursorMarks
from nightloom.operators.quality import LoadRefused
from nightloom.plans.feed import Feed
from nightloom.plans.load import (
    REJECTED,
    Delivery,
    get_last_load_epoch,
    load,
    quarantine,
    stage,
)
from nightloom.plans.rules import Delta, KeyedStrategy
from nightloom.schema import as_struct
from nightloom.session import create_local_df
from nightloom.sinks.extracts import write_extract
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.base import LandedSource
from nightloom.sources.extracts import read_extract
from nightloom.sources.inputs import Inputs


def refresh_table(
    feed: Feed,
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    since: int | CursorMarks | None = None,
) -> Delivery:
    """Extract, validate and merge a relational feed's changes, then publish the table.

    If ``since`` is omitted, the cursor is derived from the table's last load.

    Raises:
        LoadRefused: If the extract fails validation. The table and its cursor are left unchanged.
    """
    if since is None:
        since = next_cursor(get_last_load_epoch(feed, warehouse))
    raw_df = feed.source.extract(inputs, since, warehouse.new_landing(feed.name))
    (delivery,) = load(feed, raw_df, warehouse, run_date)
    if delivery.status == REJECTED:
        raise LoadRefused(f"{feed.name}: {delivery.refusal}")
    return delivery


def load_backlog(feed: Feed, inputs: Inputs, warehouse: Warehouse) -> list[Delivery]:
    """Load all pending deliveries of a landed feed, oldest first.

    Reading starts at the last loaded run date to pick up late-arriving data. Daily reports have no such
    watermark because each day is independent; use :func:`load_daily` to read only specific days.
    """
    last_load_epochs = [
        get_last_load_epoch(feed, warehouse, report)
        for report in feed.source.report_names
    ]
    raw_df = feed.source.fetch(inputs)
    if None not in last_load_epochs:
        raw_df = raw_df.filter(
            col(feed.source.night_column) >= lit(latest_run_date(min(last_load_epochs)))
        )
    return load(feed, raw_df, warehouse)


def load_night(
    feed: Feed, inputs: Inputs, warehouse: Warehouse, run_date: date
) -> list[Delivery]:
    """Load the deliveries for one run date. Reruns pick up late-arriving shards without duplicating rows."""
    raw_df = feed.source.fetch(inputs).filter(
        col(feed.source.night_column) == lit(run_date)
    )
    return load(feed, raw_df, warehouse, again_from=run_date)


def load_daily(
    feed: Feed, inputs: Inputs, warehouse: Warehouse, run_dates: Sequence[date]
) -> list[Delivery]:
    """Load a daily report for each run date. The report date is the run date minus the feed's lag.

    A scheduler passes today's date; a backfill passes many dates, whose files are parsed together.
    """
    return load(
        feed, feed.source.fetch_days(inputs, run_dates), warehouse, again_from=date.min
    )


def export_cleaned_rows(feed: Feed, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Write a feed's valid, transformed rows to the landing area as gzipped JSON Lines, and return the exported rows.

    The error budget is not enforced and the feed's tables are not modified. Invalid rows are quarantined.
    """
    landing_path = warehouse.new_landing(feed.name)
    with staging_folder(warehouse.spark, feed.name) as staging_dir:
        staged = stage(feed, feed.source.fetch(inputs), staging_dir)
        quarantine(staged, warehouse)
        cleaned_df = feed.cleaned(staged.rows)
        write_extract(cleaned_df, landing_path, "json")
    return read_extract(warehouse.spark.read, landing_path, "json", cleaned_df.schema)


def seed_table(feed: Feed, warehouse: Warehouse, df: DataFrame) -> None:
    """Replace the feed's table with a full snapshot, partitioned as later merges expect."""
    feed.table(warehouse).replace(
        df, feed.rule.layout if isinstance(feed.rule, KeyedStrategy) else None
    )


def create_missing_tables(feed: Feed, inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish an empty table for each target with no accepted delivery yet, so that readers can query it."""
    source = feed.source
    for report in source.report_names:
        table = feed.table(warehouse, report)
        if any(target.exists() for target in feed.rule.tables(table)):
            continue
        if isinstance(source, LandedSource):
            raw_df = source.fetch(inputs).filter("false")
        else:
            raw_df = create_local_df(inputs.spark, [], as_struct(source.schema))
        empty_df = source.narrow(feed.cleaned(source.check(raw_df)), report)
        if feed.stamp:
            empty_df = empty_df.selectExpr("*", f"CAST(NULL AS DATE) AS {feed.stamp}")
        feed.rule.write(table, Delta(empty_df, latest_run_date(FULL_LOAD_FLOOR)))
