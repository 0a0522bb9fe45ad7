"""Parse fetched CSV files into records of string cells.

Each file is decoded and split once, in the JVM, by expressions that flag corrupt data instead of raising.
Python only decompresses gzip and zip archives, which Spark's functions cannot. A file must fit in a task's memory;
:func:`nightloom.sources.extracts.read_csv` streams larger ones.
"""

import gzip
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from nightloom.functions import csv_text
from nightloom.functions.sql import identifier
from nightloom.operators.quality import NO_RECORDS, UNREADABLE
from nightloom.operators.reshape import with_columns_once

CELLS, FAULT = "_cells", "_fault"

_MEMBERS_COLUMN = "_members"
_BYTES_PER_BATCH = 8 << 20

# Exceptions the standard library raises for a corrupt or encrypted archive.
_CORRUPT_FILE_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)


@dataclass(frozen=True)
class CsvFormat:
    """CSV storage options. ``packing`` is the compression: ``gzip``, ``zip`` or None; a zip may have many members."""

    packing: str | None = None
    encoding: str = "utf-8"
    header: bool = True

    def __post_init__(self):
        if self.encoding not in csv_text.ENCODINGS:
            raise ValueError(
                f"unknown encoding {self.encoding!r}; use one of {', '.join(csv_text.ENCODINGS)}"
            )
        if self.packing not in (None, "gzip", "zip"):
            raise ValueError(f"unknown packing {self.packing!r}")


def unpack_records(
    files_df: DataFrame, csv_format: CsvFormat, content_column: str = "content"
) -> DataFrame:
    """Explode each file's content into one row per CSV record, with its values in ``_cells``.

    A file with any corrupt data, or with no records, yields a single row with the reason in ``_fault``.
    """
    passthrough_columns = [
        identifier(column) for column in files_df.columns if column != content_column
    ]
    if csv_format.packing:
        members_df = _decompress_files(files_df, csv_format.packing, content_column)
    else:
        members_df = files_df.selectExpr(
            *passthrough_columns,
            f"array({identifier(content_column)}) AS {_MEMBERS_COLUMN}",
        )
    records_expr = csv_text.records(
        csv_text.decode_bytes("member", csv_format.encoding)
    )
    split_df = with_columns_once(
        members_df,
        {"_split": f"transform({_MEMBERS_COLUMN}, member -> {records_expr})"},
    )

    first_data_row = 2 if csv_format.header else 1
    is_corrupt = f"_split IS NULL OR exists(_split, own -> NOT {csv_text.is_fully_parsed('own')})"
    is_empty = f"forall(_split, own -> size(own) < {first_data_row})"
    validated_df = split_df.selectExpr(
        *passthrough_columns,
        f"CASE WHEN {is_corrupt} THEN '{UNREADABLE}' WHEN {is_empty} THEN '{NO_RECORDS}' END AS {FAULT}",
        f"flatten(transform(_split, own -> slice(own, {first_data_row}, size(own)))) AS _records",
    )
    exploded_df = validated_df.selectExpr(
        *passthrough_columns,
        FAULT,
        f"explode_outer(if({FAULT} IS NULL, _records, NULL)) AS _record",
    )
    return with_columns_once(
        exploded_df, {CELLS: csv_text.cells("_record")}
    ).selectExpr(*passthrough_columns, CELLS, FAULT)


def _decompress_files(
    files_df: DataFrame, compression: str, content_column: str
) -> DataFrame:
    """Replace each archive with an array of its decompressed members, or null if it is corrupt."""

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch = batch.drop_columns(content_column)
            pending = []
            pending_bytes = 0
            for rows_read, archive in enumerate(batch[content_column], start=1):
                pending.append(_members(archive.as_py(), compression))
                pending_bytes += sum(map(len, pending[-1] or ()))
                if pending_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                    members = pa.array(pending, pa.list_(pa.binary()))
                    yield passthrough_batch[
                        rows_read - len(pending) : rows_read
                    ].append_column(_MEMBERS_COLUMN, members)
                    pending, pending_bytes = [], 0

    passthrough_fields = [
        field for field in files_df.schema if field.name != content_column
    ]
    return files_df.mapInArrow(
        decompress_batches,
        StructType(
            [*passthrough_fields, StructField(_MEMBERS_COLUMN, ArrayType(BinaryType()))]
        ),
    )


def _members(content: bytes | None, compression: str) -> list[bytes] | None:
    if not content:
        return None
    try:
        if compression == "gzip":
            return [gzip.decompress(content)]
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                archive.read(member)
                for member in archive.infolist()
                if not member.is_dir()
            ]
    except _CORRUPT_FILE_ERRORS:
        return None


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
