"""Named reporting periods, relative to a run date."""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit

Bounds = tuple[date | None, date | None]

DEFAULT_PERIOD = "YESTERDAY"
CUSTOM_PERIOD = "CUSTOM_DATE"


class Period(NamedTuple):
    """A date range with inclusive bounds. ``ALL_TIME`` is unbounded."""

    name: str
    first_day: date | None
    last_day: date | None


def _day_range(anchor: date, start_offset: int, end_offset: int) -> Bounds:
    return anchor + timedelta(days=start_offset), anchor + timedelta(days=end_offset)


def _week_start_monday(day: date) -> date:
    return day - timedelta(days=day.weekday())


def _week_start_sunday(day: date) -> date:
    return day - timedelta(days=day.isoweekday() % 7)


def _month_bounds(day: date) -> Bounds:
    month_start = day.replace(day=1)
    return month_start, (month_start + timedelta(days=31)).replace(day=1) - timedelta(
        days=1
    )


NAMED_PERIODS: dict[str, Callable[[date], Bounds]] = {
    "TODAY": lambda today: (today, today),
    "YESTERDAY": lambda today: _day_range(today, -1, -1),
    "LAST_7_DAYS": lambda today: _day_range(today, -7, -1),
    "LAST_14_DAYS": lambda today: _day_range(today, -14, -1),
    "LAST_WEEK": lambda today: _day_range(_week_start_monday(today), -7, -1),
    "LAST_BUSINESS_WEEK": lambda today: _day_range(_week_start_monday(today), -7, -3),
    "LAST_WEEK_SUN_SAT": lambda today: _day_range(_week_start_sunday(today), -7, -1),
    "THIS_WEEK_SUN_TODAY": lambda today: (_week_start_sunday(today), today),
    "THIS_WEEK_MON_TODAY": lambda today: (_week_start_monday(today), today),
    "THIS_MONTH": _month_bounds,
    "LAST_MONTH": lambda today: _month_bounds(today.replace(day=1) - timedelta(days=1)),
    "ALL_TIME": lambda today: (None, None),
}


def resolve_period(
    run_date: date, name: str | None = None, *custom_dates: date
) -> Period:
    """Resolve a period name to its date bounds.

    Names are case-insensitive and may use ``-`` for ``_``; the default is yesterday. ``CUSTOM_DATE``
    takes a single date, or the two endpoints of a range in either order.
    """
    canonical_name = (name or DEFAULT_PERIOD).upper().replace("-", "_")
    if canonical_name == CUSTOM_PERIOD:
        if len(custom_dates) not in (1, 2):
            raise ValueError(f"{CUSTOM_PERIOD} needs one day or two")
        return Period(canonical_name, min(custom_dates), max(custom_dates))
    if canonical_name not in NAMED_PERIODS:
        raise ValueError(
            f"unknown period {name!r}; use one of {', '.join([*NAMED_PERIODS, CUSTOM_PERIOD])}"
        )
    if custom_dates:
        raise ValueError(f"only {CUSTOM_PERIOD} takes days")
    return Period(canonical_name, *NAMED_PERIODS[canonical_name](run_date))


def in_period(day: Column, period: Period) -> Column:
    """Check whether a date falls within the period. Null dates never match."""
    if period.first_day is None:
        return day.isNotNull()
    return day.between(lit(period.first_day), lit(period.last_day))
