"""Load deliveries: validate once, quarantine invalid records, then reject or write each delivery.

Raw rows are parsed once, regardless of how many deliveries they contain, and staged as Parquet.
Only one row of metrics per delivery is collected to the driver.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import chain, dropwhile
from math import inf
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from nightloom.clock import next_cursor, run_start_epoch
from nightloom.folders import materialize, materialize_measured, staging_folder
from nightloom.functions.sql import string
from nightloom.operators.quality import (
    IS_VALID,
    LoadRefused,
    get_invalid_rows,
    check_error_budget,
    record_counts,
)
from nightloom.plans.feed import Feed
from nightloom.plans.rules import Delta
from nightloom.session import run_in_parallel
from nightloom.sinks.layouts import partition_by_column
from nightloom.sinks.table import Watermarks
from nightloom.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
ALREADY_LOADED = "already-loaded"
REJECTED = "refused"

_CURSOR_PROPERTY = "cursor"
_NIGHT_COUNT_PREFIX = "records of night "

# Optional source columns used to trace a quarantined record back to its origin.
_LINEAGE_COLUMNS = ("line_id", "file_name")


@dataclass(frozen=True)
class Delivery:
    """A single delivery of a feed, including its status once a load has been attempted."""

    night: date
    day: date | None
    report: str | None
    good_count: int
    bad_count: int
    measured: Mapping[str, Any] = field(repr=False)
    status: str | None = None
    refusal: str | None = None
    # Extraction cursor in epoch seconds, set when the run extracted the data itself.
    cursor: int | None = None

    @property
    def label(self) -> str:
        return "_".join(
            str(part) for part in (self.night, self.day, self.report) if part
        )


@dataclass(frozen=True)
class StagedFeed:
    """A feed's validated, materialized rows and the deliveries they contain, oldest first."""

    feed: Feed
    rows: DataFrame
    deliveries: Sequence[Delivery]


def load(
    feed: Feed,
    raw: DataFrame,
    warehouse: Warehouse,
    night: date | None = None,
    again_from: date = date.max,
) -> list[Delivery]:
    """Validate raw rows and load them with :func:`load_staged`. ``night`` is the run date for rows without one."""
    with staging_folder(warehouse.spark, feed.name) as staging_dir:
        return load_staged(stage(feed, raw, staging_dir, night), warehouse, again_from)


def stage(
    feed: Feed,
    raw: DataFrame,
    staging_dir: str,
    night: date | None = None,
    cursor: int | None = None,
) -> StagedFeed:
    """Validate raw rows, write them partitioned by delivery, and compute each delivery's counts and metrics."""
    source = feed.source
    path = f"{staging_dir}/checked"
    aggregates = [*record_counts(), *feed.rule.aggregates(where=IS_VALID)]
    if delivery_columns := source.delivery_columns:
        staged_df = materialize(source.check(raw), path, delivery_columns)
        delivery_metrics = [
            row.asDict()
            for row in sorted(
                staged_df.groupBy(*delivery_columns).agg(*aggregates).collect()
            )
        ]
    else:
        staged_df, metrics = materialize_measured(source.check(raw), path, aggregates)
        delivery_metrics = [metrics]

    def build_delivery(metrics: dict) -> Delivery:
        delivery_key = (
            metrics.get(source.night_column, night),
            metrics.get(source.day_column),
            metrics.get(source.report_column),
        )
        return Delivery(
            *delivery_key,
            metrics["good_count"],
            metrics["bad_count"],
            measured=metrics,
            cursor=cursor,
        )

    return StagedFeed(feed, staged_df, list(map(build_delivery, delivery_metrics)))


def quarantine(staged: StagedFeed, warehouse: Warehouse) -> None:
    """Write invalid records to the quarantine table, partitioned by delivery. Reruns overwrite those partitions."""
    labels = [delivery.label for delivery in staged.deliveries if delivery.bad_count]
    if not labels:
        return
    delivery_columns = staged.feed.source.delivery_columns
    lineage_columns = [
        column for column in _LINEAGE_COLUMNS if column in staged.rows.columns
    ]
    label_col = (
        concat_ws("_", *delivery_columns) if delivery_columns else lit(labels[0])
    )
    invalid_df = get_invalid_rows(
        staged.rows, [*delivery_columns, *lineage_columns]
    ).withColumn("delivery", label_col)
    warehouse.quarantine(staged.feed.name).replace_partitions(
        invalid_df, partition_by_column("delivery"), labels
    )


def load_staged(
    staged: StagedFeed, warehouse: Warehouse, again_from: date = date.max
) -> list[Delivery]:
    """Load staged deliveries oldest first. A rejected delivery is skipped without blocking the others.

    Each table tracks its loaded run dates and their record counts. A delivery's cursor comes from the preceding run.
    A previously loaded delivery is reloaded, replacing its earlier data, if its record count has changed or it is
    dated on or after ``again_from``. Reloads never go further back than the available deliveries can restore.
    """
    feed = staged.feed
    cleaned_df = staged.feed.cleaned(staged.rows)
    quarantine(staged, warehouse)

    def load_report(report: str | None) -> list[Delivery]:
        report_deliveries = [
            delivery for delivery in staged.deliveries if delivery.report == report
        ]
        marks = _read_table_properties(feed, warehouse, report)
        accepted = []
        results = {}
        for delivery in report_deliveries:
            try:
                check_error_budget(delivery.bad_count, feed.budget)
                accepted.append(
                    (
                        delivery,
                        _build_delta(
                            feed,
                            cleaned_df,
                            delivery,
                            marks,
                            [prior for prior, _ in accepted],
                        ),
                    )
                )
            except LoadRefused as error:
                log.warning(
                    "%s: refused the delivery %s: %s", feed.name, delivery.label, error
                )
                results[delivery.label] = replace(
                    delivery, status=REJECTED, refusal=str(error)
                )
        pending = _get_pending_deltas(feed, accepted, marks, again_from)
        feed.rule.write_all(
            feed.table(warehouse, report),
            [delta for _, delta in pending],
            feed.source.night_column,
        )
        for delivery, _ in pending:
            log.info(
                "%s: loaded the delivery %s, skipping %d bad records",
                feed.name,
                delivery.label,
                delivery.bad_count,
            )
            results[delivery.label] = replace(delivery, status=LOADED)
        return [
            results.get(delivery.label) or replace(delivery, status=ALREADY_LOADED)
            for delivery in report_deliveries
        ]

    return list(
        chain.from_iterable(
            run_in_parallel(warehouse.spark, load_report, feed.source.report_names)
        )
    )


def require_new_rows(
    staged: StagedFeed, warehouse: Warehouse, delivery: Delivery
) -> None:
    """Raise ``LoadRefused`` if the feed requires rows and the delivery has no valid rows past its cursor."""
    _build_delta(
        staged.feed,
        staged.feed.cleaned(staged.rows),
        delivery,
        _read_table_properties(staged.feed, warehouse, delivery.report),
        [],
    )


def get_last_load_epoch(
    feed: Feed, warehouse: Warehouse, report: str | None = None, day: date | None = None
) -> int | None:
    """Return the start epoch of the latest run loaded into the table, or into the given day of it."""
    return _read_table_properties(feed, warehouse, report).get(_last_load_property(day))


def get_last_cursor(feed: Feed, warehouse: Warehouse) -> int:
    """Return the cursor used to extract the table's last delta."""
    return feed.table(warehouse).mark(_CURSOR_PROPERTY) or next_cursor(None)


def _read_table_properties(
    feed: Feed, warehouse: Warehouse, report: str | None
) -> Watermarks:
    return feed.rule.tables(feed.table(warehouse, report))[-1].marks()


def _last_load_property(day: date | None) -> str:
    return f"loaded {day}" if day else "loaded"


def _record_count_property(delivery: Delivery) -> str:
    return (
        f"records of day {delivery.day}"
        if delivery.day
        else f"{_NIGHT_COUNT_PREFIX}{delivery.night}"
    )


def _get_loaded_dates(marks: Watermarks) -> set[date]:
    return {
        date.fromisoformat(name.removeprefix(_NIGHT_COUNT_PREFIX))
        for name in marks
        if name.startswith(_NIGHT_COUNT_PREFIX)
    }


def _get_pending_deltas(
    feed: Feed,
    accepted: list[tuple[Delivery, Delta]],
    marks: Watermarks,
    again_from: date,
) -> list[tuple[Delivery, Delta]]:
    """Return the accepted (delivery, delta) pairs that need to be written to the table."""
    if not feed.source.night_column:
        return accepted

    def needs_load(delivery: Delivery) -> bool:
        is_newer = run_start_epoch(delivery.night) > marks.get(
            _last_load_property(delivery.day), -inf
        )
        return (
            is_newer
            or delivery.night >= again_from
            or marks.get(_record_count_property(delivery)) != delivery.good_count
        )

    def is_latest(delivery: Delivery) -> bool:
        return run_start_epoch(delivery.night) >= marks.get(
            _last_load_property(delivery.day), -inf
        )

    if not feed.rule.is_cumulative:
        return [
            (delivery, delta)
            for delivery, delta in accepted
            if is_latest(delivery) and needs_load(delivery)
        ]
    # Re-merging a run may overwrite changes from later runs, so all of those must be replayed after it.
    last_missing_date = max(
        _get_loaded_dates(marks) - {delivery.night for delivery, _ in accepted},
        default=date.min,
    )
    return list(
        dropwhile(
            lambda pair: pair[0].night < last_missing_date or not needs_load(pair[0]),
            accepted,
        )
    )


def _build_delta(
    feed: Feed,
    cleaned_df: DataFrame,
    delivery: Delivery,
    marks: Watermarks,
    prior_deliveries: Sequence[Delivery],
) -> Delta:
    """Build a delta from a delivery's cleaned rows, recomputing metrics if they may differ from the staged rows."""
    last_load_epoch, metrics = (
        marks.get(_last_load_property(delivery.day)),
        delivery.measured,
    )
    watermark_updates = {
        _last_load_property(delivery.day): run_start_epoch(delivery.night)
    }
    if feed.source.night_column:
        run_dates = _get_loaded_dates(marks) | {
            prior.night for prior in prior_deliveries
        }
        cursor = next_cursor(
            max(
                (
                    run_start_epoch(run_date)
                    for run_date in run_dates
                    if run_date < delivery.night
                ),
                default=None,
            )
        )
        watermark_updates[_record_count_property(delivery)] = delivery.good_count
        is_reload = last_load_epoch is not None and last_load_epoch >= run_start_epoch(
            delivery.night
        )
    else:
        cursor = (
            next_cursor(last_load_epoch) if delivery.cursor is None else delivery.cursor
        )
        is_reload = False

    predicates = [
        f"{column} = {string(str(metrics[column]))}"
        for column in feed.source.delivery_columns
    ]
    delta_df = feed.source.narrow(
        cleaned_df.filter(" AND ".join(predicates)) if predicates else cleaned_df,
        delivery.report,
    )
    if feed.changes:
        delta_df = feed.changes.apply(delta_df, feed.changes.marks_at(cursor))
    if feed.stamp:
        delta_df = delta_df.withColumn(feed.stamp, lit(delivery.night))
    if (feed.transforms or feed.changes) and (feed.rule.measures or feed.require_rows):
        metrics = (
            delta_df.agg(expr("count(*) AS good_count"), *feed.rule.aggregates())
            .collect()[0]
            .asDict()
        )
    if feed.require_rows and not metrics["good_count"]:
        raise LoadRefused("the extract is empty")
    return Delta(
        delta_df,
        delivery.night,
        delivery.day,
        cursor,
        {**watermark_updates, _CURSOR_PROPERTY: cursor},
        metrics,
        is_reload,
    )
