"""Incrementally maintain a materialized join view from two extract streams."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import chain, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, expr, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from nightloom.operators.merge import union_by_name
from nightloom.operators.versions import EXTRACT_DATE
from nightloom.plans.rules import Append, Delta, Upsert
from nightloom.plans.views import StoredView
from nightloom.schema import as_struct
from nightloom.session import run_in_parallel
from nightloom.sinks.layouts import PartitionSpec, partition_by_column
from nightloom.sinks.table import Table
from nightloom.sinks.warehouse import Warehouse
from nightloom.streaming.batches import MicroBatch, start_foreach_batch

# (stream name, extract date), stored in the log's partition column as ``<name>_<date>``.
_ExtractKey = tuple[str, date]
_EXTRACT_COLUMN = "extract"
_EXTRACT_PARTITION_SPEC = partition_by_column(_EXTRACT_COLUMN)

# An exporter writes a manifest once one side's extract for a date is complete. The extract may be empty.
MANIFEST_SCHEMA = f"side STRING, {EXTRACT_DATE} DATE, row_count BIGINT"

_CYCLE_WATERMARK_KEY = "cycle"


def build_extract_manifest(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Build the manifest for completed extracts: one row count per side for every date present on any side."""
    dates_df = union_by_name(
        *[
            df.select(EXTRACT_DATE, lit(side).alias("side"))
            for side, df in extracts.items()
        ]
    )
    counts_df = dates_df.groupBy(EXTRACT_DATE).agg(
        *[count_if(col("side") == side).alias(side) for side in extracts]
    )
    return counts_df.unpivot(EXTRACT_DATE, list(extracts), "side", "row_count")


def _tag_with_extract_id(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        concat(lit(f"{name}_"), EXTRACT_DATE).alias(_EXTRACT_COLUMN),
        struct("*").alias(name),
    )


@dataclass(frozen=True)
class ViewStream:
    """Upserts streams into both sides of a join view and refreshes the view in one cycle per extract date.

    A refresh reads from the view's own watermarks, so its result depends on what a cycle contains, and a date can
    span micro-batches. Rows are therefore buffered in a log, partitioned by date, until their date is complete on both
    sides: the manifest's row count is reached, or a later date has started. The cycle then reads only that date. Each
    stream must deliver its dates in order. They share one log because every action on a batch reads all streams' files.

    Attributes:
        keys: The primary key of each side of the join.
        layouts: The partition spec of each side's table.
    """

    view: StoredView
    replicas: Warehouse
    keys: Mapping[str, str]
    layouts: Mapping[str, PartitionSpec] = field(default_factory=dict)

    def seed(
        self, lines_df: DataFrame, details_df: DataFrame, snapshot_date: date
    ) -> None:
        """Initialize the replicas and the view from snapshots of both sides as of ``snapshot_date``."""
        snapshots = {self.view.lines: lines_df, self.view.details: details_df}

        def write_snapshot(side: str) -> None:
            self.replicas.table(side).replace(snapshots[side], self.layouts.get(side))

        run_in_parallel(self.replicas.spark, write_snapshot, snapshots)
        self.view.refresh(
            self.replicas, {_CYCLE_WATERMARK_KEY: snapshot_date.toordinal()}
        )

    def start(
        self,
        lines_df: DataFrame,
        details_df: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        receipts: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start, or resume from the checkpoint, one query over both streams and their manifests (``receipts``)."""
        streams = {
            self.view.lines: lines_df,
            self.view.details: details_df,
            self.view.name: receipts,
        }
        tagged_df = union_by_name(
            *[
                _tag_with_extract_id(name, df)
                for name, df in streams.items()
                if df is not None
            ],
            fill_missing=True,
        )
        if receipts is None:
            tagged_df = tagged_df.withColumn(
                self.view.name, lit(None).cast(as_struct(MANIFEST_SCHEMA))
            )
        return start_foreach_batch(tagged_df, self._take, checkpoint, interval)

    def finish(self) -> None:
        """Run the cycles that have no manifest. Call only once the query has drained and no extract is partially written."""
        cycles = self._waiting()
        if not cycles and not self.replicas.table(self.view.name).exists():
            cycles = [date.min]
        self._run_cycles(cycles, self._measure(cycles))

    @property
    def _sides(self) -> tuple[str, str]:
        return self.view.lines, self.view.details

    @property
    def _log(self) -> Table:
        return self.replicas.table(self.view.name).sibling("log")

    def _rule(self, side: str) -> Upsert:
        return Upsert((self.keys[side],), layout=self.layouts.get(side))

    def _dates(self, name: str) -> set[date]:
        extracts = [
            extract_id.rpartition("_")
            for extract_id in self._log.partitions(_EXTRACT_PARTITION_SPEC)
        ]
        return {
            date.fromisoformat(day) for stream, _, day in extracts if stream == name
        }

    def _logged(self, name: str, cycles: Iterable[date]) -> DataFrame:
        extract_ids = [f"{name}_{cycle}" for cycle in cycles]
        return (
            self._log.read()
            .filter(col(_EXTRACT_COLUMN).isin(extract_ids))
            .select(f"{name}.*")
        )

    def _take(self, batch: MicroBatch) -> None:
        batch.write_once(Append(_EXTRACT_PARTITION_SPEC), self._log, batch.rows)
        pending_cycles = self._waiting()
        required_counts = self._rows_needed(pending_cycles)
        candidate_cycles = list(
            takewhile(
                lambda cycle: all(
                    (side, cycle) in required_counts for side in self._sides
                ),
                pending_cycles,
            )
        )
        extract_stats = self._measure(candidate_cycles)
        received_counts = {
            extract_key: stats["row_count"]
            for extract_key, stats in extract_stats.items()
        }

        def is_complete(cycle: date) -> bool:
            return all(
                received_counts.get((side, cycle), 0) >= required_counts[side, cycle]
                for side in self._sides
            )

        self._run_cycles(takewhile(is_complete, candidate_cycles), extract_stats)

    def _waiting(self) -> list[date]:
        cycle_watermark = (
            self.replicas.table(self.view.name).mark(_CYCLE_WATERMARK_KEY) or 0
        )
        return sorted(
            day
            for day in set().union(*map(self._dates, self._sides))
            if day.toordinal() > cycle_watermark
        )

    def _rows_needed(self, cycles: Sequence[date]) -> dict[_ExtractKey, int]:
        """Return each extract's required row count, if known: the manifest count, or 0 once a later date has started."""
        required_counts = {}
        if manifest_dates := self._dates(self.view.name).intersection(cycles):
            manifest_df = self._logged(self.view.name, manifest_dates)
            counts_df = manifest_df.groupBy("side", to_date(EXTRACT_DATE)).agg(
                F.max("row_count")
            )
            required_counts = {
                (side, cycle): count
                for side, cycle, count in counts_df.collect()
                if count is not None
            }
        for side in self._sides:
            latest_date = max(self._dates(side), default=date.min)
            required_counts |= {
                (side, cycle): 0 for cycle in cycles if cycle < latest_date
            }
        return required_counts

    def _measure(self, cycles: Sequence[date]) -> dict[_ExtractKey, dict]:
        """Compute the ``row_count`` and upsert statistics of each non-empty extract, in one pass per side."""

        def collect_stats(side: str) -> list[tuple[_ExtractKey, dict]]:
            by_date = self._logged(side, cycles).groupBy(
                to_date(EXTRACT_DATE).alias(EXTRACT_DATE)
            )
            stats_df = by_date.agg(
                expr("count(*) AS row_count"), *self._rule(side).aggregates()
            )
            return [
                ((side, row[EXTRACT_DATE]), row.asDict()) for row in stats_df.collect()
            ]

        return (
            dict(
                chain(*run_in_parallel(self.replicas.spark, collect_stats, self._sides))
            )
            if cycles
            else {}
        )

    def _run_cycles(
        self, cycles: Iterable[date], extract_stats: Mapping[_ExtractKey, dict]
    ) -> None:
        """Upsert both sides and refresh the view for each cycle.

        The upserts are idempotent, so they are safe to replay. The view's watermark commits each cycle.
        """

        def upsert(cycle: date, side: str) -> None:
            delta = Delta(
                self._logged(side, [cycle]), measured=extract_stats.get((side, cycle))
            )
            self._rule(side).write(self.replicas.table(side), delta)

        since = None
        for cycle in cycles:
            run_in_parallel(self.replicas.spark, partial(upsert, cycle), self._sides)
            since = self.view.refresh(
                self.replicas, {_CYCLE_WATERMARK_KEY: cycle.toordinal()}, since
            )
