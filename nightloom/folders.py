"""Shared staging folders, and file system operations that Spark's readers and writers do not provide."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nightloom.functions.sql import identifier


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightloom-"))
    return sc.getCheckpointDir()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it when the ``with`` block exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def staging_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a :func:`temporary_folder` that is accessible to all executors."""
    return temporary_folder(spark, _get_checkpoint_root(spark), label)


def materialize(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back.

    Later actions see the same rows even if the source changes or an executor is lost, and
    Spark has accurate size statistics when it chooses a join strategy.
    """
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return (
        materialized_df.selectExpr(*map(identifier, rows.columns))
        if partition_by
        else materialized_df
    )


def materialize_measured(
    rows: DataFrame, folder: str, measures: Sequence[Column]
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return small aggregate metrics observed during the write."""
    observation = Observation()
    return materialize(rows.observe(observation, *measures), folder), observation.get


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority Spark would use, so other programs resolve the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Idempotent: does nothing if the source is missing or the target exists."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(source_path) and not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"{source} could not be renamed to {target}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
