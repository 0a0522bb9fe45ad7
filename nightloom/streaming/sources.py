"""Streaming sources for landed extract files."""

from pyspark.sql import DataFrame, SparkSession

from nightloom.schema import Schema
from nightloom.sources.extracts import read_extract


def stream_extracts(
    spark: SparkSession,
    landing_dir: str,
    file_format: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that ``write_extract`` lands in a directory. By default, a batch reads all new files."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return read_extract(reader, landing_dir, file_format, schema)
