"""Write strategies that apply a validated delta to a feed's target tables.

Each strategy pairs a merge from :mod:`nightloom.operators.merge` with the partitions that it can
affect, so that the other partitions are neither read nor rewritten.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nightloom.clock import next_cursor, run_start_epoch
from nightloom.folders import materialize, materialize_measured, staging_folder
from nightloom.functions.sql import identifier
from nightloom.functions.times import scale_epoch
from nightloom.operators import merge
from nightloom.operators.keys import (
    can_broadcast,
    is_integer_id,
    key_size_sql,
    packed_size,
)
from nightloom.operators.reshape import route
from nightloom.schema import SchemaRoutes
from nightloom.session import run_in_parallel
from nightloom.sinks.layouts import PartitionSpec, TimeRangeBuckets, partition_by_column
from nightloom.sinks.table import Watermarks, Partitions, Table
from nightloom.task_sizes import PARTITIONS_PER_TASK

# Maps each metric name to (aggregate function, SQL expression). The aggregate's result must be small.
MetricSpecs = Mapping[str, tuple[str, str]]

# A replay materializes its result after this many deltas to keep the query plan small.
_DELTAS_PER_PLAN = 16


@dataclass(frozen=True)
class Delta:
    """A batch of valid rows ready to be written. The rows are read more than once, so they must be deterministic.

    Attributes:
        night: The date of the nightly run that delivered the batch.
        day: The date that the batch covers, for a daily report.
        cursor: The start of the extraction window, in epoch seconds.
        marks: Watermarks to commit together with the rows.
        measured: The strategy's metrics for the rows, if an earlier pass has already computed them.
        is_repeat: Whether the table has already loaded this run date or a later one.
    """

    rows: DataFrame
    night: date | None = None
    day: date | None = None
    cursor: int = next_cursor(None)
    marks: Watermarks = field(default_factory=dict)
    measured: Mapping[str, Any] | None = None
    is_repeat: bool = False


def _merge_properties(deltas: Sequence[Delta]) -> Watermarks:
    return {name: value for delta in deltas for name, value in delta.marks.items()}


class WriteStrategy(ABC):
    """Base class for strategies that write deltas to a table."""

    @property
    def is_cumulative(self) -> bool:
        """Whether the table accumulates all deltas, rather than holding only the latest one or one per day."""
        return False

    @property
    def measures(self) -> MetricSpecs:
        """The metrics that must be computed on a delta before it is written."""
        return {}

    def tables(self, table: Table) -> list[Table]:
        """Return the target tables. The last one stores the watermarks."""
        return [table]

    @abstractmethod
    def write(self, table: Table, delta: Delta) -> None:
        """Apply the delta and commit the result."""

    def write_all(
        self, table: Table, deltas: Sequence[Delta], run_date_column: str | None = None
    ) -> None:
        """Apply deltas, oldest first. ``run_date_column`` identifies the run that loaded each existing row."""
        for delta in deltas:
            self.write(table, delta)

    def write_staged(
        self, table: Table, df: DataFrame, marks: Watermarks | None = None
    ) -> None:
        """Stage rows and collect their metrics before writing. Use when recomputing them is expensive or unsafe."""
        with staging_folder(table.spark, table.name) as staging_dir:
            staged_df, metrics = materialize_measured(
                df, f"{staging_dir}/delta", [count("*"), *self.aggregates()]
            )
            self.write(table, Delta(staged_df, marks=marks or {}, measured=metrics))

    def aggregates(self, where: str = "true") -> list[Column]:
        """Return an aliased aggregate column for each metric, over the rows that match a SQL predicate."""
        return [
            F.expr(f"{func}(if({where}, {expr}, NULL)) AS {name}")
            for name, (func, expr) in self.measures.items()
        ]

    def _measured(self, delta: Delta) -> Mapping[str, Any]:
        if delta.measured is not None or not self.measures:
            return delta.measured or {}
        (metrics,) = delta.rows.agg(*self.aggregates()).collect()
        return metrics.asDict()


class Replace(WriteStrategy):
    """Overwrite the whole table with the delta, which also removes rows deleted at the source."""

    def write(self, table: Table, delta: Delta) -> None:
        table.replace(delta.rows, marks=delta.marks)


class CumulativeStrategy(WriteStrategy):
    """Base class for strategies that merge each delta into the existing rows."""

    layout: PartitionSpec | None

    @property
    def is_cumulative(self) -> bool:
        return True

    @abstractmethod
    def merged(self, existing_df: DataFrame | None, delta: Delta) -> DataFrame:
        """Return the merged rows that replace ``existing_df``."""

    @abstractmethod
    def touched(self, table: Table, delta: Delta) -> Partitions:
        """Return the partitions in which the delta may replace or delete rows."""

    def write_all(
        self, table: Table, deltas: Sequence[Delta], run_date_column: str | None = None
    ) -> None:
        """Apply deltas. Runs that were already loaded are replayed in a single write that replaces their rows."""
        if not any(delta.is_repeat for delta in deltas):
            return super().write_all(table, deltas)
        existing_df = table.read()
        run_dates = [delta.night for delta in deltas]
        has_run_date = run_date_column in existing_df.columns
        is_replayed = (
            col(run_date_column).isin(run_dates).eqNullSafe(True)
            if has_run_date
            else lit(False)
        )
        affected_partitions = self.layout and self.layout.partitions_of(
            existing_df.filter(is_replayed)
        ).union(*[self.touched(table, delta) for delta in deltas])
        with staging_folder(table.spark, table.name) as staging_dir:

            def replay_deltas(df: DataFrame) -> DataFrame:
                df = df.filter(~is_replayed)
                for delta_number, delta in enumerate(deltas, start=1):
                    df = self.merged(df, delta)
                    df = (
                        df
                        if delta_number % _DELTAS_PER_PLAN
                        else materialize(df, f"{staging_dir}/{delta_number}")
                    )
                return self.layout.gather(df) if self.layout else df

            table.rewrite(
                replay_deltas,
                self.layout,
                affected_partitions,
                _merge_properties(deltas),
            )


@dataclass(frozen=True)
class Append(CumulativeStrategy):
    """Append the delta without modifying existing rows."""

    layout: PartitionSpec | None = None

    def merged(self, existing_df: DataFrame | None, delta: Delta) -> DataFrame:
        return (
            delta.rows
            if existing_df is None
            else merge.union_by_name(existing_df, delta.rows)
        )

    def touched(self, table: Table, delta: Delta) -> Partitions:
        return ()

    def write(self, table: Table, delta: Delta) -> None:
        table.append(delta.rows, self.layout, delta.marks)


@dataclass(frozen=True)
class ReplaceDay(WriteStrategy):
    """Overwrite the partition for the delta's report date (or run date, if unset), even if the delta is empty."""

    column: str = "load_date"

    def write(self, table: Table, delta: Delta) -> None:
        self.write_all(table, [delta])

    def write_all(
        self, table: Table, deltas: Sequence[Delta], run_date_column: str | None = None
    ) -> None:
        """Overwrite the deltas' date partitions in a single write, using the last delta for each date."""
        if dfs_by_date := {
            str(delta.day or delta.night): delta.rows for delta in deltas
        }:
            table.replace_partitions(
                merge.union_by_name(*dfs_by_date.values()),
                partition_by_column(self.column),
                list(dfs_by_date),
                _merge_properties(deltas),
            )


@dataclass(frozen=True)
class KeyedStrategy(CumulativeStrategy):
    """Base class for merges that change only the rows whose keys appear in the delta.

    With a ``layout``, only the partitions that contain those keys are rewritten. The partition
    value must be derived from the keys alone.
    """

    keys: tuple[str, ...]
    layout: PartitionSpec | None = field(default=None, kw_only=True)

    @property
    def measures(self) -> MetricSpecs:
        metric_specs = {"_key_bytes": ("sum", key_size_sql(self.keys))}
        if self.layout:
            metric_specs["_partitions"] = (
                "collect_set",
                f"coalesce(string({self.layout.expression}), '')",
            )
        return metric_specs

    @abstractmethod
    def merge(
        self, existing_df: DataFrame | None, delta_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Merge ``delta_df`` into ``existing_df``, given the size of the delta's keys in bytes."""

    def merged(self, existing_df: DataFrame | None, delta: Delta) -> DataFrame:
        return self.merge(
            existing_df, delta.rows, self._measured(delta)["_key_bytes"] or 0
        )

    def touched(self, table: Table, delta: Delta) -> Partitions:
        return {value or None for value in self._measured(delta).get("_partitions", ())}

    def write(self, table: Table, delta: Delta) -> None:
        delta = replace(delta, measured=self._measured(delta))
        affected_partitions = self.touched(table, delta)

        def apply_delta(existing_df: DataFrame | None) -> DataFrame:
            if (
                existing_df is not None
                and len(affected_partitions) > 1
                and self._is_shuffled(existing_df, delta)
            ):
                return self.layout.gather(self.merged(existing_df, delta))
            if (
                existing_df is not None
                and len(affected_partitions) > PARTITIONS_PER_TASK
            ):
                return self.merged(
                    existing_df,
                    replace(delta, rows=self.layout.gather(delta.rows, writers=1)),
                )
            return self.merged(existing_df, delta)

        table.rewrite(
            apply_delta, self.layout, affected_partitions, delta.marks, confined=True
        )

    def _is_shuffled(self, existing_df: DataFrame, delta: Delta) -> bool:
        return not can_broadcast(delta.measured["_key_bytes"] or 0)


@dataclass(frozen=True)
class Upsert(KeyedStrategy):
    """Upsert the delta, replacing all existing rows with matching keys. Keys may be SQL expressions."""

    null_key_as: int | None = None

    def __post_init__(self):
        if self.layout and self.null_key_as is not None:
            raise ValueError(
                "a null key that stands for another lies in a different partition; use no layout"
            )

    def merge(
        self, existing_df: DataFrame | None, delta_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        return merge.upsert(
            existing_df, delta_df, self.keys, self.null_key_as, key_bytes
        )

    def merged(self, existing_df: DataFrame | None, delta: Delta) -> DataFrame:
        delta = replace(delta, measured=self._measured(delta))
        if existing_df is not None and self._fits_packed(existing_df, delta):
            return merge.upsert_with_bitmap(existing_df, delta.rows, *self.keys)
        return super().merged(existing_df, delta)

    def _measured(self, delta: Delta) -> Mapping[str, Any]:
        """Return the delta's metrics, adding the keys' bitmap size if the raw keys are too large to broadcast."""
        metrics = super()._measured(delta)
        if (
            "_packed_bytes" in metrics
            or self.null_key_as is not None
            or can_broadcast(metrics["_key_bytes"] or 0)
        ):
            return metrics
        return {**metrics, "_packed_bytes": packed_size(delta.rows, self.keys)}

    def _fits_packed(self, existing_df: DataFrame, delta: Delta) -> bool:
        return can_broadcast(delta.measured.get("_packed_bytes")) and is_integer_id(
            existing_df, self.keys
        )

    def _is_shuffled(self, existing_df: DataFrame, delta: Delta) -> bool:
        return super()._is_shuffled(existing_df, delta) and not self._fits_packed(
            existing_df, delta
        )


@dataclass(frozen=True)
class UpsertLatest(KeyedStrategy):
    """Keep the rows with the highest ``sequence`` for each key, regardless of arrival order or batching."""

    sequence: str

    def merge(
        self, existing_df: DataFrame | None, delta_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        (key,) = self.keys
        return merge.upsert_latest(existing_df, delta_df, key, self.sequence, key_bytes)


class ReplaceVersions(KeyedStrategy):
    """Replace the row versions present in the delta, and keep the other versions, deduplicated."""

    def merge(
        self, existing_df: DataFrame | None, delta_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        return merge.replace_versions(existing_df, delta_df, self.keys, key_bytes)


@dataclass(frozen=True)
class Compact(KeyedStrategy):
    """Keep one row per key, with the latest ``time`` seen for that key."""

    time: str

    def merge(
        self, existing_df: DataFrame | None, delta_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        return merge.compact(existing_df, delta_df, self.keys, self.time)


@dataclass(frozen=True)
class ReplaceTail(CumulativeStrategy):
    """Overwrite a keyless log from a cutoff time onward. Earlier weekly partitions are not rewritten.

    Attributes:
        cutoffs: Cutoff candidates in priority order; the first non-null one is used. ``earliest`` is
            the delta's minimum timestamp, ``cursor`` is the start of its extraction window, and
            ``last_night`` is the cursor from the previous night's run, whether or not that run loaded.
        keep_nulls: Whether to keep existing rows with a null timestamp.
    """

    time: str
    cutoffs: tuple[str, ...] = ("earliest",)
    keep_nulls: bool = False
    unit: str = "ms"

    @property
    def measures(self) -> MetricSpecs:
        return {"_earliest": ("min", self.time)} if "earliest" in self.cutoffs else {}

    @property
    def layout(self) -> PartitionSpec:
        return TimeRangeBuckets(self.time, self.unit).layout

    def merged(self, existing_df: DataFrame | None, delta: Delta) -> DataFrame:
        return merge.replace_tail(
            existing_df,
            delta.rows,
            self.time,
            self._cutoff(delta),
            keep_nulls=self.keep_nulls,
        )

    def touched(self, table: Table, delta: Delta) -> Partitions:
        buckets = TimeRangeBuckets(self.time, self.unit)
        cutoff = self._cutoff(delta)
        time_partitions = (
            table.partitions(self.layout) - {None} if cutoff is not None else set()
        )
        affected_partitions = {
            bucket
            for bucket in time_partitions
            if int(bucket) >= buckets.band_of(cutoff)
        }
        return affected_partitions if self.keep_nulls else affected_partitions | {None}

    def write(self, table: Table, delta: Delta) -> None:
        delta = replace(delta, measured=self._measured(delta))

        def apply_delta(existing_df: DataFrame | None) -> DataFrame:
            if existing_df is None:
                return delta.rows
            return self.merged(
                existing_df, replace(delta, rows=self.layout.gather(delta.rows))
            )

        table.rewrite(apply_delta, self.layout, self.touched(table, delta), delta.marks)

    def _cutoff(self, delta: Delta) -> int | None:
        candidates = (self._candidate(name, delta) for name in self.cutoffs)
        return next(
            (candidate for candidate in candidates if candidate is not None), None
        )

    def _candidate(self, name: str, delta: Delta) -> int | None:
        match name:
            case "earliest":
                return self._measured(delta)["_earliest"]
            case "cursor":
                return scale_epoch(delta.cursor, self.unit)
            case "last_night":
                return scale_epoch(
                    next_cursor(run_start_epoch(delta.night - timedelta(days=1))),
                    self.unit,
                )
        raise ValueError(f"unknown cutoff {name!r}")


@dataclass(frozen=True)
class SnapshotThenReplace(WriteStrategy):
    """Snapshot the current table to ``<table>_history``, dated the day before the run, then fully refresh it.

    The history table has one row per element of ``array``, whose fields are renamed by ``aliases``.
    """

    array: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    column: str = "snapshot_date"

    def tables(self, table: Table) -> list[Table]:
        return [table.sibling("history"), table]

    def write(self, table: Table, delta: Delta) -> None:
        """Snapshot and overwrite the table. Reruns skip the snapshot because it has already been saved."""
        with table.together() as txn_table:
            if not delta.is_repeat:
                snapshot_date, existing_df = (
                    delta.night - timedelta(days=1),
                    txn_table.read_if_exists(),
                )
                existing_df = (
                    delta.rows.limit(0) if existing_df is None else existing_df
                )
                snapshot_df = merge.build_snapshot(
                    existing_df, self.array, self.aliases, snapshot_date, self.column
                )
                txn_table.sibling("history").replace_partitions(
                    snapshot_df, partition_by_column(self.column), [str(snapshot_date)]
                )
            txn_table.replace(delta.rows, marks=delta.marks)


@dataclass(frozen=True)
class ReplaceRoutes(WriteStrategy):
    """Fully refresh one ``<table>_<route>`` table per route, each with its own schema, in one atomic commit."""

    routes: SchemaRoutes

    def tables(self, table: Table) -> list[Table]:
        return [table.sibling(name) for name in self.routes.schemas]

    def write(self, table: Table, delta: Delta) -> None:
        route_dfs = route(delta.rows, self.routes)
        with table.together() as txn_table:
            run_in_parallel(
                table.spark,
                lambda name: txn_table.sibling(name).replace(
                    route_dfs[name], marks=delta.marks
                ),
                route_dfs,
            )


@dataclass(frozen=True)
class SplitByColumn(WriteStrategy):
    """Route rows to ``<table>_<route>`` by column value and write each table with ``rule``, in one atomic commit.

    Rows whose value is not in ``routes`` are dropped.
    """

    by: str
    routes: Sequence[str | int]
    rule: WriteStrategy

    @property
    def is_cumulative(self) -> bool:
        return self.rule.is_cumulative

    def tables(self, table: Table) -> list[Table]:
        return [
            target
            for value in self.routes
            for target in self.rule.tables(table.sibling(str(value)))
        ]

    def write(self, table: Table, delta: Delta) -> None:
        self._write_once(table, [delta], None)

    def write_all(
        self, table: Table, deltas: Sequence[Delta], run_date_column: str | None = None
    ) -> None:
        if self.is_cumulative and any(delta.is_repeat for delta in deltas):
            self._write_once(table, deltas, run_date_column)
        else:
            super().write_all(table, deltas)

    def _write_once(
        self, table: Table, deltas: Sequence[Delta], run_date_column: str | None
    ) -> None:
        with table.together() as txn_table:

            def write_route(value: str | int) -> None:
                matches_route = col(identifier(self.by)) == value
                route_deltas = [
                    replace(delta, rows=delta.rows.filter(matches_route), measured=None)
                    for delta in deltas
                ]
                self.rule.write_all(
                    txn_table.sibling(str(value)), route_deltas, run_date_column
                )

            run_in_parallel(table.spark, write_route, self.routes)
