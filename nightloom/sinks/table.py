"""Plain Parquet tables updated through staged writes.

Spark cannot overwrite a folder that the same query reads, and a failed overwrite loses the table. New rows are
therefore written to a staging folder, and the table, or just the affected partitions, is then swapped
by renaming. The table folder holds only current data, so any Parquet reader can read it::

    tables/orders/_band=12/part-00000.parquet
    tables/orders/_table.json                   schema, partition spec and watermarks

Replaced files are deleted only if the current process wrote them. Older files are moved to ``_retired``,
next to the tables, for a retention job to clean up. Each table supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from nightloom.folders import (
    list_folder,
    create_text_file,
    exists,
    read_text,
    temporary_folder,
)
from nightloom.functions.sql import identifier
from nightloom.session import bind_to_session
from nightloom.sinks.layouts import PartitionSpec
from nightloom.sinks.swap import (
    MOVING,
    RETIRED,
    STAGING,
    Move,
    recover_interrupted_swaps,
    atomic_swap,
)
from nightloom.task_sizes import (
    PARTITIONS_PER_TASK,
    with_small_task_session,
    create_small_task_session,
)

Watermarks = Mapping[str, int]
Partitions = Collection[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DESCRIPTION = "_table.json"

_THIS_PROCESS = uuid4().hex

# Below this size, opening and closing a file costs about as much as processing its rows.
_SMALL_FILE_BYTES = 256 * 2**10


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata stored alongside the data files.

    Attributes:
        marks: Watermarks that track writer progress, such as a cursor. Committed atomically with the data.
        writer: ID of the process that last modified the table.
        inherited: Entries in the table folder that predate that process, which it must never delete.
    """

    schema: dict
    layout: PartitionSpec | None
    marks: Watermarks
    writer: str
    inherited: Sequence[str]


@dataclass(frozen=True)
class StagedWrite:
    """Data staged in the ``work`` folder, and the renames that commit it to ``table``."""

    table: "Table"
    work: str
    moves: Sequence[Move]


@dataclass
class _PendingWrites:
    drafts: list[StagedWrite] = field(default_factory=list)
    folders: ExitStack = field(default_factory=ExitStack)


class Table:
    """A Parquet table on any file system that Spark can write to."""

    def __init__(
        self, spark: SparkSession, path: str, pending: _PendingWrites | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parent, _, self.name = (
            self.path if "/" in self.path else f"./{self.path}"
        ).rpartition("/")
        self._pending = pending

    def sibling(self, suffix: str) -> "Table":
        """Return the table named ``<name>_<suffix>`` in the same parent folder."""
        return Table(self.spark, f"{self.path}_{suffix}", self._pending)

    @contextmanager
    def together(self) -> Iterator["Table"]:
        """Yield this table in a transaction that commits on exit. The table and each sibling may be written once."""
        if self._pending:
            yield self
            return
        pending = _PendingWrites()
        with pending.folders:
            yield Table(self.spark, self.path, pending)
            publish(pending.drafts)

    def describe(self) -> TableMetadata | None:
        """Return the table metadata, or None if the table has never been written."""
        with MOVING:
            recover_interrupted_swaps(self.spark, self.parent)
            if not exists(self.spark, f"{self.path}/{_DESCRIPTION}"):
                return None
            fields = json.loads(read_text(self.spark, f"{self.path}/{_DESCRIPTION}"))
        return TableMetadata(
            **{
                **fields,
                "layout": fields["layout"] and PartitionSpec(**fields["layout"]),
            }
        )

    def exists(self) -> bool:
        return self.describe() is not None

    def marks(self) -> Watermarks:
        """Return the last committed value of each watermark."""
        metadata = self.describe()
        return metadata.marks if metadata else {}

    def mark(self, name: str) -> int | None:
        return self.marks().get(name)

    def partitions(self, layout: PartitionSpec) -> set[str | None]:
        """Return the existing partition values, or an empty set if the table is not partitioned by ``layout``."""
        metadata = self.describe()
        return (
            set(self._partition_folders(self.path))
            if metadata and metadata.layout == layout
            else set()
        )

    def read(self) -> DataFrame:
        """Read the table. As with any Parquet folder, the DataFrame is only valid until the table is rewritten."""
        df = self.read_if_exists()
        if df is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return df

    def read_if_exists(self) -> DataFrame | None:
        """Read the table, or return None if it does not exist.

        Partitioned tables are read in small splits to avoid task skew between large files and small deltas.
        """
        metadata = self.describe()
        if metadata and metadata.layout:
            return bind_to_session(
                self.spark, self._scan_in_small_tasks(metadata, [self.path])
            )
        return self._scan(metadata, [self.path]) if metadata else None

    def replace(
        self,
        rows: DataFrame,
        layout: PartitionSpec | None = None,
        marks: Watermarks | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._change(
            self.describe(),
            layout.gather(rows, writers=1) if layout else rows,
            layout,
            marks,
            replaced=None,
        )

    def copy_from(self, source: "Table", columns: Sequence[str] = ("*",)) -> None:
        """Overwrite the table with the rows of ``source``, reusing its partitioning to avoid a shuffle."""
        source_metadata = source.describe()
        if source_metadata is None:
            raise FileNotFoundError(f"no table has been published at {source.path}")
        source_df = source._scan_in_small_tasks(source_metadata, [source.path]).select(
            *columns
        )
        self._change(
            self.describe(),
            source_df,
            source_metadata.layout,
            marks=None,
            replaced=None,
        )

    def append(
        self,
        rows: DataFrame,
        layout: PartitionSpec | None = None,
        marks: Watermarks | None = None,
    ) -> None:
        """Append rows, creating the table if needed. Existing files are not rewritten."""
        self.replace_partitions(rows, layout, (), marks)

    def replace_partitions(
        self,
        rows: DataFrame,
        layout: PartitionSpec | None,
        partitions: Partitions,
        marks: Watermarks | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, which must all belong to those partitions."""
        metadata = self.describe()
        if metadata and metadata.layout != layout:
            raise ValueError(
                f"{self.name} is divided by {metadata.layout}, not by {layout}"
            )
        self._change(
            metadata,
            rows,
            layout,
            marks,
            partitions if metadata else None,
            within=partitions,
        )

    def rewrite(
        self,
        merge_fn: Callable[[DataFrame | None], DataFrame],
        layout: PartitionSpec | None = None,
        partitions: Partitions | None = None,
        marks: Watermarks | None = None,
        confined: bool = False,
    ) -> None:
        """Replace the existing rows with ``merge_fn(existing_df)``, passing None if the table does not exist yet.

        If ``partitions`` is given, only those are read and rewritten. Set ``confined`` only if the merge
        adds no rows to other partitions. A table not yet partitioned by ``layout`` is rewritten in full.
        """
        metadata = self.describe()
        if metadata and layout and metadata.layout == layout and partitions is not None:
            folders = self._partition_folders(self.path)
            paths = [
                f"{self.path}/{folders[value]}"
                for value in folders
                if value in partitions
            ]
            merged_df = merge_fn(self._scan_to_rewrite(metadata, paths))
            self._change(
                metadata,
                merged_df,
                layout,
                marks,
                partitions,
                within=partitions if confined else (),
            )
        else:
            self.replace(
                merge_fn(metadata and self._scan(metadata, [self.path])), layout, marks
            )

    def compact(self) -> None:
        """Compact the table into fewer files. Appends accumulate small files, which slow down reads."""
        self.replace(self.read().hint("rebalance"), self.describe().layout)

    def _change(
        self,
        metadata: TableMetadata | None,
        rows: DataFrame,
        layout: PartitionSpec | None,
        marks: Watermarks | None,
        replaced: Partitions | None,
        within: Partitions = (),
    ) -> None:
        """Stage and commit ``rows``, overwriting the ``replaced`` partitions, or the whole table if that is None."""
        if replaced is not None:
            rows = self._like_stored(rows, metadata)
        with self.together() as transaction:
            staging_path = transaction._pending.folders.enter_context(
                temporary_folder(self.spark, f"{self.parent}/{STAGING}", self.name)
            )
            work_dir = staging_path.removeprefix(f"{self.parent}/")
            _write_partitions(rows, f"{staging_path}/new", layout, within)

            is_last_writer = metadata and metadata.writer == _THIS_PROCESS
            inherited = set(
                metadata.inherited
                if is_last_writer
                else list_folder(self.spark, self.path)
            )
            trash = f"{work_dir}/old"
            retired = work_dir.replace(STAGING, RETIRED, 1)
            if replaced is None:
                overwritten = inherited
                backup_dir = trash if is_last_writer and not inherited else retired
                moves = (
                    [(self.name, backup_dir)] if exists(self.spark, self.path) else []
                )
                moves.append((f"{work_dir}/new", self.name))
            else:
                folders = self._partition_folders(self.path) if layout else {}
                overwritten = {
                    _DESCRIPTION,
                    *(
                        folders.pop(value)
                        for value in set(replaced)
                        if value in folders
                    ),
                }
                moves = [
                    (
                        f"{self.name}/{name}",
                        f"{retired if name in inherited else trash}/{name}",
                    )
                    for name in overwritten
                ]
                staged_entries = [
                    *self._arrivals(f"{staging_path}/new", folders.values()),
                    _DESCRIPTION,
                ]
                moves += [
                    (f"{work_dir}/new/{name}", f"{self.name}/{name}")
                    for name in staged_entries
                ]

            marks = {**(metadata.marks if metadata else {}), **(marks or {})}
            # A single placeholder represents all top-level files, since they are always replaced together.
            still_inherited = sorted(
                {name if "=" in name else "files" for name in inherited - overwritten}
            )
            new_metadata = TableMetadata(
                rows.schema.jsonValue(), layout, marks, _THIS_PROCESS, still_inherited
            )
            create_text_file(
                self.spark,
                f"{staging_path}/new/{_DESCRIPTION}",
                json.dumps(asdict(new_metadata)),
            )
            transaction._pending.drafts.append(StagedWrite(self, work_dir, moves))

    def _like_stored(self, rows: DataFrame, metadata: TableMetadata) -> DataFrame:
        """Validate ``rows`` against the table schema and match its column order.

        If files had different schemas, readers would see only some of the columns.
        """
        columns = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(metadata.schema)
        }
        if dict(rows.dtypes) != columns:
            raise ValueError(
                f"{self.name} has the columns {columns}, not {dict(rows.dtypes)}; replace it whole"
            )
        return (
            rows
            if rows.columns == list(columns)
            else rows.selectExpr(*map(identifier, columns))
        )

    def _arrivals(
        self, folder: str, existing_folders: Collection[str]
    ) -> Iterator[str]:
        """Yield the staged paths to move: whole partitions, or individual files if the target folder already exists."""
        for name in list_folder(self.spark, folder):
            if name in existing_folders:
                yield from (
                    f"{name}/{file}" for file in self._arrivals(f"{folder}/{name}", ())
                )
            elif "=" in name or not name.startswith("_"):
                yield name

    def _partition_folders(self, folder: str) -> dict[str | None, str]:
        values = {
            name: unquote(name.partition("=")[2])
            for name in list_folder(self.spark, folder)
            if "=" in name
        }
        return {
            None if value == _NULL_PARTITION else value: name
            for name, value in values.items()
        }

    def _scan(self, metadata: TableMetadata, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        if not paths or not metadata.layout:
            return self.spark.read.schema(schema).parquet(*paths)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*map(identifier, schema.names))

    def _scan_in_small_tasks(
        self, metadata: TableMetadata, paths: Sequence[str]
    ) -> DataFrame:
        """Scan in a small-task session, so the rows, or a merge built on them, can be written without a sort."""
        return Table(create_small_task_session(self.spark), self.path)._scan(
            metadata, paths
        )

    def _scan_to_rewrite(
        self, metadata: TableMetadata, partition_paths: Sequence[str]
    ) -> DataFrame:
        """Scan partitions in small tasks, compacting the small files left by earlier incremental writes.

        With many partitions, a partition's small files rarely share a task, so the file count would
        otherwise grow with every rewrite.
        """
        df = self._scan_in_small_tasks(metadata, partition_paths)
        if len(partition_paths) <= PARTITIONS_PER_TASK:
            return df
        is_small_file = df.metadataColumn("_metadata")["file_size"] < _SMALL_FILE_BYTES
        return df.filter(~is_small_file).union(
            metadata.layout.gather(df.filter(is_small_file), writers=1)
        )


def publish(drafts: Sequence[StagedWrite]) -> None:
    """Atomically commit staged writes to tables that share a parent folder."""
    if drafts:
        first = drafts[0]
        atomic_swap(
            first.table.spark,
            first.table.parent,
            [move for write in drafts for move in write.moves],
            first.work,
        )


def _write_partitions(
    rows: DataFrame, folder: str, layout: PartitionSpec | None, within: Partitions
) -> None:
    """Write rows as Parquet. If ``within`` names a single partition, write directly to its folder."""
    partition_values = [_NULL_PARTITION if value is None else value for value in within]
    if not layout:
        rows.write.parquet(folder)
    elif len(partition_values) == 1 and re.fullmatch(
        r"[\w-]+", partition_values[0], re.ASCII
    ):
        rows.drop(layout.column).write.parquet(
            f"{folder}/{layout.column}={partition_values[0]}"
        )
    else:
        output_df = with_small_task_session(rows).withColumn(
            layout.column, expr(layout.expression)
        )
        output_df.write.parquet(folder, partitionBy=layout.column)
