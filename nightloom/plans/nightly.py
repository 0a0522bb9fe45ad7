"""The nightly job: run extract, transform and load for every data object in a manifest.

Objects are independent: a failure leaves that object's table unchanged and does not block the others.
Every stage of every object is recorded in the run history, from which the next run derives its cursors.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from nightloom.clock import next_cursor, latest_run_date
from nightloom.folders import staging_folder
from nightloom.operators import history
from nightloom.operators.history import (
    FAILED,
    FAILED_SKIPPED,
    INCORRECT_CONFIG,
    SKIPPED,
    STAGES,
    SUCCESS,
)
from nightloom.operators.quality import LoadRefused, require_rows
from nightloom.plans.feed import Feed
from nightloom.plans.load import (
    REJECTED,
    Delivery,
    StagedFeed,
    load_staged,
    require_new_rows,
    stage,
)
from nightloom.session import DEFAULT_PARALLELISM, run_in_parallel, create_local_df
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.base import LandedSource
from nightloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

RUN, SKIP = FLAGS = ("RUN", "SKIP")

MANIFEST_SCHEMA = """
    data_object STRING, etl_mode STRING, run_flag STRING, extract_flag STRING, transform_flag STRING,
    load_flag STRING, start_epoch STRING
"""


class Task(NamedTuple):
    """The result of one stage for one object. Field order matches ``history.TASK_SCHEMA``."""

    data_object: str
    stage: str
    status: str
    started: int
    ended: int


@dataclass
class ObjectRun:
    """The results of a run for one data object."""

    name: str
    cursor: int
    tasks: list[Task] = field(default_factory=list)
    deliveries: list[Delivery] = field(default_factory=list)
    error: Exception | None = None


@dataclass(frozen=True)
class RunReport:
    """The results of a run across all data objects."""

    job_id: int
    objects: Sequence[ObjectRun]

    def failed_objects(self) -> dict[str, list[str]]:
        """Map each stage to the objects that failed in that stage or an earlier one."""
        failed_tasks = [
            task for run in self.objects for task in run.tasks if FAILED in task.status
        ]
        return {
            stage_name: sorted(
                task.data_object for task in failed_tasks if task.stage == stage_name
            )
            for stage_name in STAGES
        }

    def raise_unexpected(self) -> None:
        """Re-raise the first error not caused by a rejected or missing delivery."""
        for run in self.objects:
            if run.error and not isinstance(run.error, LoadRefused):
                raise run.error


def default_manifest(
    spark: SparkSession,
    names: Sequence[str],
    start_epoch: int | None = None,
    mode: str = "PARTIAL",
) -> DataFrame:
    """Build a manifest that runs all stages of the named objects, from ``start_epoch`` or else their run history."""
    rows = [
        (name, mode, RUN, RUN, RUN, RUN, str(start_epoch or "DEFAULT"))
        for name in names
    ]
    return create_local_df(spark, rows, MANIFEST_SCHEMA)


def run_nightly(
    manifest: DataFrame,
    started_at: int,
    warehouse: Warehouse,
    inputs: Inputs,
    feeds: Mapping[str, Feed],
    parallelism: int = DEFAULT_PARALLELISM,
) -> RunReport:
    """Refresh the manifest's objects. ``started_at`` is the run's start time in epoch seconds.

    Objects run concurrently, and their tasks are recorded together at the end. With a parallelism
    of 1 they run in manifest order and the job's history is rewritten after each, so a killed run
    keeps the cursors of its completed objects. A load that was published but not recorded is
    simply reprocessed by the next run.
    """
    spark = warehouse.spark
    monotonic_start = time.monotonic()
    history_df = read_history(warehouse)
    job_id = history.next_job_id(history_df)
    entries = history.resolve_cursors(manifest, history_df, started_at).collect()

    def now() -> int:
        return started_at + int(time.monotonic() - monotonic_start)

    def refresh_object(entry: Row) -> ObjectRun:
        return _run_object(
            entry,
            feeds.get(entry.data_object),
            latest_run_date(started_at),
            warehouse,
            inputs,
            now,
        )

    if parallelism == 1:
        manifest_order = [name for (name,) in manifest.select("data_object").collect()]
        batches = [
            [entry]
            for entry in sorted(
                entries, key=lambda entry: manifest_order.index(entry.data_object)
            )
        ]
    else:
        batches = [entries]
    object_runs = []
    for batch in batches:
        is_recorded = bool(object_runs)
        object_runs += run_in_parallel(spark, refresh_object, batch, parallelism)
        tasks_df = create_local_df(
            spark,
            [task for run in object_runs for task in run.tasks],
            history.TASK_SCHEMA,
        )
        record_job(
            warehouse, tasks_df.coalesce(1), started_at, job_id, again=is_recorded
        )

    report = RunReport(job_id, object_runs)
    for stage_name, failed_names in report.failed_objects().items():
        if failed_names:
            log.warning(
                "job %d: %s failed for %s", job_id, stage_name, ", ".join(failed_names)
            )
    return report


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's run history, or an empty DataFrame before the first run."""
    history_df = warehouse.history.read_if_exists()
    return (
        create_local_df(warehouse.spark, [], history.HISTORY_SCHEMA)
        if history_df is None
        else history_df
    )


def record_job(
    warehouse: Warehouse,
    tasks_df: DataFrame,
    started_at: int,
    job_id: int | None = None,
    again: bool = False,
) -> None:
    """Append a job's tasks to the run history, using the next job ID unless one is given.

    If ``again`` is set, replace the job's existing rows so that it has a single status and end time.
    """
    if job_id is None:
        job_id = history.next_job_id(read_history(warehouse))
    job_df = history.build_history_rows(tasks_df, job_id, started_at)
    if again:
        warehouse.history.rewrite(
            lambda history_df: history_df.filter(f"job_id <> {job_id}").unionByName(
                job_df
            )
        )
    else:
        warehouse.history.append(job_df)


def _run_object(
    entry: Row,
    feed: Feed | None,
    run_date: date,
    warehouse: Warehouse,
    inputs: Inputs,
    now: Callable[[], int],
) -> ObjectRun:
    run = ObjectRun(entry.data_object, entry.cursor_epoch)
    with staging_folder(warehouse.spark, "nightly") as staging_dir:
        runner = _get_runner_class(feed)(
            entry, feed, run_date, warehouse, inputs, staging_dir, run.deliveries
        )
        for stage_name, run_stage in zip(
            STAGES, (runner.extract, runner.transform, runner.load), strict=True
        ):
            started_at, status = now(), _get_skip_status(
                entry, stage_name, has_failed=run.error is not None
            )
            if status is None:
                try:
                    run_stage()
                    status = SUCCESS
                except Exception as error:
                    log.warning(
                        "%s: %s failed: %s",
                        run.name,
                        stage_name,
                        error,
                        exc_info=not isinstance(error, LoadRefused),
                    )
                    status, run.error = FAILED, error
            run.tasks.append(Task(run.name, stage_name, status, started_at, now()))
    return run


def _get_skip_status(entry: Row, stage_name: str, has_failed: bool) -> str | None:
    """Return the status to record for a skipped stage, or None if the stage should run."""
    flag = entry[f"{stage_name}_flag"]
    if entry.run_flag == SKIP:
        return SKIPPED
    if entry.run_flag != RUN or flag not in FLAGS:
        return INCORRECT_CONFIG
    if has_failed:
        return FAILED_SKIPPED
    return SKIPPED if flag == SKIP else None


@dataclass
class _StageRunner:
    """Runs the ETL stages for one object. Rows are always validated: if transform is skipped, load runs it."""

    entry: Row
    feed: Feed | None
    night: date
    warehouse: Warehouse
    inputs: Inputs
    folder: str
    deliveries: list[Delivery]
    extracted: DataFrame | None = None
    extracted_from: int | None = None
    staged: StagedFeed | None = None

    def extract(self) -> None:
        raise LoadRefused("no feed is declared under this name")

    def raw(self) -> DataFrame:
        if self.extracted is None:
            raise LoadRefused("nothing was extracted")
        return self.extracted

    def transform(self) -> None:
        self.staged = self.staged or stage(
            self.feed, self.raw(), self.folder, self.night, self.extracted_from
        )

    def load(self) -> None:
        self.transform()
        self.deliveries += load_staged(self.staged, self.warehouse, self.again_from())
        due_deliveries = [
            delivery for delivery in self.deliveries if self.is_due_tonight(delivery)
        ]
        if not due_deliveries:
            raise LoadRefused(f"nothing has arrived for {self.night}")
        for delivery in due_deliveries:
            if delivery.status == REJECTED:
                raise LoadRefused(f"{delivery.label}: {delivery.refusal}")

    def is_due_tonight(self, delivery: Delivery) -> bool:
        return True

    def again_from(self) -> date:
        return self.night

    def has_tables(self) -> bool:
        return any(table.exists() for table in self.feed.tables(self.warehouse))


class _RelationalStageRunner(_StageRunner):
    """Extracts from the run's cursor. Falls back to a full load if the table has run history but is missing."""

    def extract(self) -> None:
        is_table_missing = self.entry.basis == "history" and not self.has_tables()
        self.extracted_from = cursor = (
            next_cursor(None) if is_table_missing else self.entry.cursor_epoch
        )
        self.extracted = self.feed.source.extract(
            self.inputs, cursor, self.warehouse.new_landing(self.feed.name)
        )


class _LandedStageRunner(_StageRunner):
    """Loads everything landed since the last successful run date, including that date's late-arriving shards.

    A full or configured cursor replays the deliveries after it. Only deliveries due in this run determine the status.
    """

    def extract(self) -> None:
        require_rows(self.feed.source.fetch_due(self.inputs, self.night, self.night))
        if self.feed.require_rows:
            self.transform()
            for delivery in filter(self.is_due_tonight, self.staged.deliveries):
                require_new_rows(self.staged, self.warehouse, delivery)

    def raw(self) -> DataFrame:
        start_date = None
        if self.entry.last_success_epoch is not None and self.has_tables():
            start_date = min(
                latest_run_date(self.entry.last_success_epoch), self.again_from()
            )
        return self.feed.source.fetch_due(self.inputs, start_date, self.night)

    def again_from(self) -> date:
        """Return the first run date to reload. ``FULL`` mode needs no replay if each delivery is self-contained."""
        is_incremental = self.feed.rule.is_cumulative and not self.feed.full_dumps
        if (
            self.entry.basis == "configured"
            or self.entry.basis == "full"
            and is_incremental
        ):
            return min(
                latest_run_date(self.entry.cursor_epoch) + timedelta(days=1), self.night
            )
        return self.night

    def is_due_tonight(self, delivery: Delivery) -> bool:
        return self.feed.source.due_on(delivery.night, delivery.day) == self.night


def _get_runner_class(feed: Feed | None) -> type[_StageRunner]:
    if feed is None:
        return _StageRunner
    return (
        _LandedStageRunner
        if isinstance(feed.source, LandedSource)
        else _RelationalStageRunner
    )
