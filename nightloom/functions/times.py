"""Epoch conversions and date formatting, independent of the session time zone and locale."""

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    convert_timezone,
    date_sub,
    expr,
    lit,
    lpad,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    to_utc_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

from nightloom.clock import NIGHTLY_START, ZONE, ZONE_LABEL

Epoch = TypeVar("Epoch", int, Column)

UNITS_PER_SECOND = {"s": 1, "ms": 1000}

# Epoch second range for years 1 to 9999. Values outside it have no four-digit year and convert to null.
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799


def scale_epoch(seconds: Epoch, unit: str) -> Epoch:
    """Convert epoch seconds to ``unit`` (``s`` or ``ms``)."""
    return seconds * UNITS_PER_SECOND[unit]


def millis_to_seconds(millis: Column) -> Column:
    """Convert epoch milliseconds to seconds, rounding down even for times before 1970."""
    return call_function("div", millis, lit(1000)) - (millis % 1000 < 0).cast("int")


def epoch_to_local_time(seconds: Column, zone: str = ZONE) -> Column:
    """Convert epoch seconds to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    valid_seconds = when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    utc_time = timestamp_add(
        "SECOND", valid_seconds, expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    return convert_timezone(lit("UTC"), lit(zone), utc_time)


def epoch_to_date(seconds: Column, zone: str = ZONE) -> Column:
    """Convert epoch seconds to the calendar date in ``zone``."""
    return epoch_to_local_time(seconds, zone).cast("date")


def format_epoch(seconds: Column, zone: str = ZONE, label: str = ZONE_LABEL) -> Column:
    """An epoch second as 12-hour text, such as ``2024-03-31 12:02:00 AM IST``.

    ``date_format`` is of no use here: it goes through the session's zone, where the time may not exist.
    """
    local_time = epoch_to_local_time(seconds, zone)
    time_str = local_time.cast("string")
    hour = F.hour(local_time)
    return concat(
        substring(time_str, 1, 11),
        lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0"),
        substring(time_str, 14, 6),
        when(hour < 12, f" AM {label}").otherwise(f" PM {label}"),
    )


def local_time_to_epoch(timestamp: Column, zone: str = ZONE) -> Column:
    """Return epoch milliseconds for a timestamp that was parsed as UTC but represents local time in ``zone``."""
    return unix_millis(to_utc_timestamp(timestamp, zone))


def run_start_epoch_col(run_date: Column) -> Column:
    """Return the start time of the nightly run for ``run_date``, in epoch seconds."""
    return unix_seconds(
        concat(run_date.cast("string"), lit(f" {NIGHTLY_START} {ZONE}")).cast(
            "timestamp_ltz"
        )
    )


def day_label(day: Column, lag: int = 0) -> Column:
    """Format the date ``lag`` days before ``day`` as ``yyyyMMdd``."""
    return replace(date_sub(day, lag).cast("string"), lit("-"))


def month_label(day: Column, lag: int = 0) -> Column:
    """Format the calendar month ``lag`` months before ``day`` as ``yyyyMM``. The month before 31 March is February."""
    return substring(day_label(add_months(day, -lag)), 1, 6)


def day_from_label(label: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null for invalid dates."""
    return regexp_replace(
        label, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
    ).try_cast("date")
