"""Tests for run scheduling, epoch conversions and reporting periods."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from nightloom.clock import next_cursor, latest_run_date, run_start_epoch
from nightloom.functions import times
from nightloom.functions.periods import resolve_period
from tests.support.compare import assert_rows_equal


def test_nightly_run_starts_two_minutes_after_local_midnight():
    assert run_start_epoch(date(2024, 3, 31)) == 1711823520
    assert [latest_run_date(1711823519), latest_run_date(1711823520)] == [
        date(2024, 3, 30),
        date(2024, 3, 31),
    ]
    assert [next_cursor(None), next_cursor(1711823520)] == [1420050590, 1711823510]


def test_format_epoch_handles_midnight_noon_and_session_timezone_dst_gap(frame):
    expected = {
        1711823520: "2024-03-31 12:02:00 AM IST",
        1711866600: "2024-03-31 12:00:00 PM IST",
        1710018000: "2024-03-10 02:30:00 AM IST",
        2**62: None,
        None: None,
    }
    assert_rows_equal(
        frame("s LONG", *expected).select("s", times.format_epoch(col("s"))),
        expected.items(),
    )


def test_millis_to_seconds_rounds_down(frame):
    expected = {1999: 1, 0: 0, -1: -1, -1000: -1, 2**63 - 1: 9223372036854775}
    assert_rows_equal(
        frame("ms LONG", *expected).select("ms", times.millis_to_seconds(col("ms"))),
        expected.items(),
    )


def test_converts_local_time_to_epoch_millis(frame):
    df = frame("t TIMESTAMP", datetime(2015, 1, 1, tzinfo=UTC))
    assert_rows_equal(df.select(times.local_time_to_epoch(col("t"))), [1420050600000])


def test_date_labels_handle_month_and_year_boundaries(frame):
    dates_df = frame("d DATE", date(2024, 3, 31), date(2024, 1, 1))
    date_col = col("d")
    labels_df = dates_df.select(
        times.day_label(date_col, 2),
        times.month_label(date_col),
        times.month_label(date_col, 1),
    )
    assert_rows_equal(
        labels_df, [("20240329", "202403", "202402"), ("20231230", "202401", "202312")]
    )
    assert_rows_equal(
        frame("l STRING", "20240229", "20230229").select(
            times.day_from_label(col("l"))
        ),
        [date(2024, 2, 29), None],
    )


@pytest.mark.parametrize(
    ("name", "first", "last"),
    [
        (None, "2023-12-30", "2023-12-30"),
        ("last-7-Days", "2023-12-24", "2023-12-30"),
        ("LAST_WEEK", "2023-12-18", "2023-12-24"),
        ("LAST_BUSINESS_WEEK", "2023-12-18", "2023-12-22"),
        ("LAST_WEEK_SUN_SAT", "2023-12-24", "2023-12-30"),
        ("THIS_WEEK_SUN_TODAY", "2023-12-31", "2023-12-31"),
        ("THIS_WEEK_MON_TODAY", "2023-12-25", "2023-12-31"),
        ("THIS_MONTH", "2023-12-01", "2023-12-31"),
        ("LAST_MONTH", "2023-11-01", "2023-11-30"),
    ],
)
def test_resolves_periods_relative_to_year_end_sunday(name, first, last):
    assert resolve_period(date(2023, 12, 31), name)[1:] == (
        date.fromisoformat(first),
        date.fromisoformat(last),
    )


def test_custom_period_accepts_single_date_or_range_in_either_order():
    start_date = date(2024, 1, 1)
    end_date = date(2024, 2, 1)
    assert resolve_period(end_date, "custom-date", end_date, start_date)[1:] == (
        start_date,
        end_date,
    )
    assert resolve_period(end_date, "CUSTOM_DATE", start_date)[1:] == (
        start_date,
        start_date,
    )


@pytest.mark.parametrize(
    "request_", [("NEXT_WEEK",), ("CUSTOM_DATE",), ("TODAY", date(2024, 1, 1))]
)
def test_invalid_periods_are_rejected(request_):
    with pytest.raises(ValueError):
        resolve_period(date(2024, 1, 1), *request_)
