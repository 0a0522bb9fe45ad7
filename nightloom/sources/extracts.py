"""Read CSV and JSON Lines files with an explicit schema, using Spark's built-in readers."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from nightloom.operators.conform import conform_columns, conform_documents
from nightloom.schema import DocumentSchema, Schema, as_struct
from nightloom.sinks.extracts import CSV_DIALECT, TIMESTAMP_OPTIONS, PADDING_COLUMN

# Spark reads "" as null unless nullValue is set to a sentinel. Unquoted empty fields are null either way.
_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "multiLine": True,
    "nullValue": "null 5d0a7c93e2b14f68",
}


def read_extract(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    schema: Schema,
) -> DataFrame:
    """Read or stream the output of ``write_extract``. It was written from typed rows, so malformed ones fail fast."""
    fields = as_struct(schema).fields
    options = {"mode": "FAILFAST", **TIMESTAMP_OPTIONS}
    if file_format == "csv":
        options |= _CSV_OPTIONS
        if len(fields) == 1:
            fields = [*fields, StructField(PADDING_COLUMN, StringType())]
    return reader.load(
        path, format=file_format, schema=StructType(fields), **options
    ).drop(PADDING_COLUMN)


def read_csv_text(
    spark: SparkSession, paths: str | list[str], schema: Schema, **options
) -> DataFrame:
    """Read CSV fields as strings, by position. Fields may span lines; short rows are padded and long rows truncated."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in as_struct(schema).names]
    )
    reader_options = {
        name: value
        for name, value in (_CSV_OPTIONS | options).items()
        if value is not None
    }
    return spark.read.schema(string_schema).options(**reader_options).csv(paths)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: Schema,
    *,
    header: bool = True,
    encoding: str = "UTF-8"
) -> DataFrame:
    """Read and validate CSV files of any size. Rows are flagged for invalid values, not for their field count.

    Each file may use LF or CRLF line endings. Its line breaks inside a field are normalized to LF.
    """
    return conform_columns(
        read_csv_text(
            spark, paths, schema, header=header, encoding=encoding, lineSep=None
        ),
        schema,
    )


def read_documents(
    spark: SparkSession, paths: str | list[str], schema: DocumentSchema
) -> DataFrame:
    """Read and validate a collection dump in plain or gzipped JSON Lines format."""
    return conform_documents(spark.read.text(paths), schema, text="value")
