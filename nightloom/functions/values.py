"""SQL expressions that cast strings to typed values, returning null for invalid input."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

# The only accepted formats. Spark's built-in casts also accept ' 7 ', '1d' and '2024'.
WHOLE_NUMBER = r"(-?[0-9]+)(?:\.0)?"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def strict_cast(text: str, data_type: DataType) -> str:
    """Cast the SQL expression ``text`` to ``data_type`` if it matches the accepted format.

    ``12.0`` parses as the integer 12 without an intermediate double, preserving full 64-bit precision.
    Timestamps are parsed as UTC regardless of the session time zone.
    """
    match data_type:
        case StringType():
            return text
        case LongType():
            return (
                rf"try_cast(regexp_extract({text}, r'\A{WHOLE_NUMBER}\z', 1) AS BIGINT)"
            )
        case DoubleType():
            return _when_matches(text, NUMBER, f"try_cast({text} AS DOUBLE)")
        case BooleanType():
            return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case DateType():
            return _when_matches(text, DATE, f"try_cast({text} AS DATE)")
        case TimestampType():
            return _when_matches(
                text, TIMESTAMP, f"try_cast(concat({text}, 'Z') AS TIMESTAMP_LTZ)"
            )
    raise TypeError(f"{data_type.simpleString()} cannot be declared for a text value")


def lenient_cast(text: str, data_type: DataType) -> str:
    """Cast a string written by Spark, which may also contain NaN, decimals or fractional seconds."""
    return f"try_cast({text} AS {data_type.simpleString()})"


def truncate_to_long(amount: str) -> str:
    """Truncate a double toward zero. Returns null for NaN and values that overflow 64 bits."""
    return f"CASE WHEN {amount} < pow(2, 63) THEN try_cast({amount} AS BIGINT) END"


def normalized_key(column: str) -> str:
    """Build a join key that ignores case and leading or trailing spaces."""
    return f"lower(trim(CAST({column} AS STRING)))"


def _when_matches(text: str, pattern: str, value: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value} END"
