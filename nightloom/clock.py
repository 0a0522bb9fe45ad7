"""Warehouse time zone, nightly run schedule and incremental load cursors."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

ZONE = "Asia/Kolkata"
ZONE_LABEL = "IST"
NIGHTLY_START = time(0, 2)

# Lower bound for a full load: 2015-01-01 00:00 local time, in epoch seconds.
FULL_LOAD_FLOOR = 1420050600

# The cursor is set slightly before the run's start time, so rows committed just as it started are not missed.
CURSOR_OVERLAP_SECONDS = 10


def run_start_epoch(run_date: date) -> int:
    """Return the start time of the nightly run on ``run_date``, in epoch seconds."""
    return int(datetime.combine(run_date, NIGHTLY_START, ZoneInfo(ZONE)).timestamp())


def latest_run_date(epoch_seconds: int) -> date:
    """Return the date of the latest nightly run scheduled at or before ``epoch_seconds``."""
    local_date = datetime.fromtimestamp(epoch_seconds, ZoneInfo(ZONE)).date()
    return (
        local_date
        if run_start_epoch(local_date) <= epoch_seconds
        else local_date - timedelta(days=1)
    )


def next_cursor(last_load_epoch: int | None) -> int:
    """Return the next cursor in epoch seconds, given the last load's start time (``None`` if never loaded)."""
    return (
        FULL_LOAD_FLOOR if last_load_epoch is None else last_load_epoch
    ) - CURSOR_OVERLAP_SECONDS
