"""Write extracts that can be read back losslessly."""

from pyspark.sql import DataFrame

# Quotes are escaped by doubling them. Spark's defaults would treat backslashes and NUL as escapes,
# and would convert carriage returns inside a field to line feeds.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}

# Empty second column for single-column CSV extracts. Without it, nulls become blank lines and are skipped on read.
PADDING_COLUMN = "_padding"

# Spark's default formats truncate timestamps to milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Gzip is not splittable, so cap the records per file to bound the size of each read task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "maxRecordsPerFile": 250_000,
    **TIMESTAMP_OPTIONS,
}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_FORMAT_OPTIONS = {
    "csv": {**_GZIP_OPTIONS, **CSV_DIALECT, "header": True, **_NO_TRIM_OPTIONS},
    "json": _GZIP_OPTIONS,
    "parquet": {},
}


def write_extract(
    df: DataFrame, path: str, file_format: str, append: bool = False
) -> None:
    """Write a DataFrame as gzipped ``csv`` with headers, gzipped ``json`` lines, or ``parquet``.

    In CSV, a null is written as an empty field and an empty string as ``""``. The folder must not exist
    unless ``append`` is set, which allows adding files to a folder that a stream is watching.
    """
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown extract format {file_format!r}; use one of {', '.join(_FORMAT_OPTIONS)}"
        )
    if file_format == "csv" and len(df.columns) == 1:
        df = df.selectExpr("*", f"string(NULL) AS {PADDING_COLUMN}")
    df.write.save(
        path,
        file_format,
        "append" if append else "errorifexists",
        **_FORMAT_OPTIONS[file_format],
    )
