"""Read raw files from a landing folder with this layout::

    <folder>/files/feed=<name>/fetched_on=<date>/...      raw report files
    <folder>/dumps/feed=<name>/extract_date=<date>/...    JSON Lines, plain or gzipped

Executors list the date folders in parallel and read the fetched files. There may be millions of files, and Spark's
built-in readers would hold the whole listing on the driver. They also skip empty files, but an empty report must
clear the data for its date. Hidden files are treated as empty. Dumps are few and large, so Spark's text reader
reads them line by line. Each ``file_path`` is relative to ``files`` or ``dumps``.
"""

import gzip
import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    url_decode,
    when,
)

from nightloom.folders import list_folder, exists, qualify_path
from nightloom.session import create_local_df
from nightloom.sources.inputs import Inputs

_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^=/]*(/|$))|\._COPYING_$"

_BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 4 << 10

_FILE_ENTRY_SCHEMA = "file_path STRING, size BIGINT, is_file BOOLEAN"


def build_landing_inputs(
    spark: SparkSession, root: str, fallback_folder: str | None = None
) -> Inputs:
    """Build inputs with files and dumps from the landing folder ``root``, and the rest from ``fallback_folder``."""
    files_df = read_landing_folder(spark, f"{root}/files")
    dumps_df = read_dump_folder(spark, f"{root}/dumps")
    return Inputs(
        spark, fallback_folder, {"landed_files": files_df, "document_dumps": dumps_df}
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each fetched file as a row of ``feed``, ``fetched_on``, ``file_path``, ``content`` and ``file_name``."""
    root = qualify_path(spark, folder)
    listing_df = list_files(spark, folder)

    @arrow_udf("BINARY")
    def read_contents(paths: pa.Array) -> pa.Array:
        file_system, base = resolve_filesystem(root)
        contents = [
            _read(file_system, f"{base}/{path}") if path else b""
            for path in paths.to_pylist()
        ]
        return pa.array(contents, pa.binary())

    ((total_cost_bytes,),) = listing_df.agg(
        F.sum(col("size") + _FILE_OPEN_COST_BYTES)
    ).collect()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (total_cost_bytes or 0) // _BYTES_PER_TASK + 1,
    )
    path = col("file_path")
    content = read_contents(
        when((col("size") > 0) & ~path.rlike(_HIDDEN_PATH_PATTERN), path)
    )
    files_df = listing_df.repartition(num_partitions, path).select(
        path, content.alias("content")
    )
    return with_feed_and_date(files_df, "fetched_on").withColumn(
        "file_name", substring_index("file_path", "/", -1)
    )


def read_dump_folder(
    spark: SparkSession, folder: str, ignore_corrupt_files: bool = False
) -> DataFrame:
    """Read each dump line as a row of ``feed``, ``extract_date``, ``file_path`` and ``doc``.

    Corrupt files raise an error unless ``ignore_corrupt_files`` is set.
    """
    lines_df = _scan(
        spark, folder, "text", "value STRING", ignoreCorruptFiles=ignore_corrupt_files
    )
    return with_feed_and_date(lines_df.toDF("file_path", "doc"), "extract_date")


def with_feed_and_date(files_df: DataFrame, date_column: str) -> DataFrame:
    """Prepend the ``feed`` and date columns parsed from ``file_path``."""
    feed = try_url_decode(
        replace(regexp_extract("file_path", "^feed=([^/]*)/", 1), lit("+"), lit("%2B"))
    )
    partition_date = regexp_extract(
        "file_path", f"^[^/]*/{date_column}=([^/]*)/", 1
    ).try_cast("date")
    return files_df.select(feed.alias("feed"), partition_date.alias(date_column), "*")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``file_path`` and ``size`` of every file under a folder."""
    root = qualify_path(spark, folder)

    def list_entries(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_filesystem(root)
        for batch in batches:
            for name in batch["file_path"].to_pylist():
                path_info = file_system.get_file_info(f"{base}/{name}")
                selector = fs.FileSelector(path_info.path, recursive=recursive)
                entries = [
                    {
                        "file_path": entry.path[len(base) + 1 :],
                        "size": entry.size,
                        "is_file": entry.is_file,
                    }
                    for entry in (
                        [path_info]
                        if path_info.is_file
                        else file_system.get_file_info(selector)
                    )
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    feeds_df = create_local_df(
        spark,
        [(name, None, None) for name in list_folder(spark, root)],
        _FILE_ENTRY_SCHEMA,
    )
    dates_df = feeds_df.mapInArrow(
        lambda batches: list_entries(batches, recursive=False), _FILE_ENTRY_SCHEMA
    )
    dates_df = dates_df.repartition(spark.sparkContext.defaultParallelism, "file_path")
    entries_df = dates_df.mapInArrow(
        lambda batches: list_entries(batches, recursive=True), _FILE_ENTRY_SCHEMA
    )
    return entries_df.filter("is_file").drop("is_file")


def list_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_path`` of every dump, with ``is_hidden`` and ``is_damaged`` (corrupt gzip) flags."""
    root = qualify_path(spark, folder)

    @arrow_udf("BOOLEAN")
    def is_corrupt_gzip(paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                path.endswith(".gz") and _is_corrupt(f"{root}/{path}")
                for path in paths.to_pylist()
            ],
            pa.bool_(),
        )

    files_df = list_files(spark, folder).repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    is_hidden = col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    return files_df.select(
        "file_path",
        is_hidden.alias("is_hidden"),
        is_corrupt_gzip("file_path").alias("is_damaged"),
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _read(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _is_corrupt(path: str) -> bool:
    file_system, location = resolve_filesystem(path)
    with file_system.open_input_stream(
        location, compression=None
    ) as compressed, gzip.open(compressed) as stream:
        try:
            while stream.read(1 << 20):
                pass
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return True
    return False


def _scan(
    spark: SparkSession, folder: str, file_format: str, column_ddl: str, **options
) -> DataFrame:
    if not exists(spark, folder):
        return create_local_df(spark, [], f"file_path STRING, {column_ddl}")
    scheme_regex = "^[^/]*(//[^/]*)?"
    prefix_length = len(re.sub(scheme_regex, "", qualify_path(spark, folder))) + 1
    path = regexp_replace(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))),
        scheme_regex,
        "",
    )
    df = spark.read.load(folder, file_format, recursiveFileLookup=True, **options)
    return df.select(
        substr(path, lit(prefix_length + 1)).alias("file_path"), column_ddl.split()[0]
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
