"""Tests for change data capture."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from nightloom.operators.changes import (
    ChangeFilter,
    filter_changed_since,
    fetch_high_water_marks,
    filter_by_bound,
    compute_lower_bound,
    filter_by_fields,
)
from nightloom.operators.versions import get_latest_rows, get_state_as_of
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [11]),
        ({"inclusive": True}, [10, 11]),
        ({"or_null": "created"}, [11, None]),
        ({"where": "created < 11"}, []),
    ],
)
def test_change_filter_handles_boundary_and_null_timestamps(frame, options, expected):
    assert_rows_equal(
        filter_changed_since(
            frame("created LONG", 9, 10, 11, None), {"created": 10}, **options
        ),
        expected,
    )


def test_high_water_marks_are_per_column_and_null_mark_selects_all_rows(frame):
    df = frame("created LONG, updated LONG", (6, None), (5, 50), (1, 51), (None, None))
    assert_rows_equal(
        filter_changed_since(df, {"created": 5, "updated": 50}), [(6, None), (1, 51)]
    )
    assert_rows_equal(filter_changed_since(df, {"created": 5, "updated": None}), df)


def test_filter_on_nested_array_field_does_not_duplicate_rows(frame):
    history_by_id = {
        1: [{"at": 7}, {"at": 8}],
        2: [{"at": None}, None, {"at": 1}],
        3: [],
        4: None,
    }
    df = frame("id INT, history ARRAY<STRUCT<at: LONG>>", *history_by_id.items())
    assert_rows_equal(
        filter_changed_since(df, {"history.at": 7}, inclusive=True).select("id"), [1]
    )


def test_cursor_is_converted_to_source_time_unit():
    assert ChangeFilter(("a", "b")).marks_at(5) == {"a": 5000, "b": 5000}
    assert ChangeFilter(("a",), unit="s").marks_at(5) == {"a": 5}


def test_high_water_marks_for_populated_empty_and_missing_tables(frame):
    df = frame("a LONG, b LONG", (300, None), (200, None))
    assert fetch_high_water_marks(df, ["a", "b"], overlap=100) == {"a": 200, "b": None}
    assert (
        fetch_high_water_marks(df.limit(0), ["a"])
        == fetch_high_water_marks(None, ["a"])
        == {"a": None}
    )


def test_filters_by_lower_bound_of_another_table(frame):
    df = frame("t LONG", 1, 5, 9, None)
    assert_rows_equal(
        filter_by_bound(
            df,
            compute_lower_bound(frame("t LONG", 5, 7), "t"),
            lambda bound: col("t") < bound,
        ),
        [1],
    )
    assert_rows_equal(
        filter_by_bound(
            df,
            compute_lower_bound(frame("t LONG"), "t", 9),
            lambda bound: col("t") < bound,
        ),
        [1, 5],
    )


def test_field_filter_excludes_null_flags(frame):
    df = frame(
        "published BOOLEAN, deleted BOOLEAN",
        (True, False),
        (True, None),
        (None, False),
        (True, True),
    )
    assert_rows_equal(
        filter_by_fields(df, {"published": True, "deleted": False}), [(True, False)]
    )


def test_state_keeps_duplicates_and_newer_null_overrides_older_value(frame):
    first, second = date(2024, 1, 1), date(2024, 1, 2)
    log_df = frame(
        "k LONG, extract_date DATE, v STRING",
        (1, first, "a"),
        (1, second, None),
        (1, second, None),
        (2, second, "b"),
    )
    assert_rows_equal(get_state_as_of(log_df, "k", first), [(1, first, "a")])
    assert_rows_equal(
        get_state_as_of(log_df, "k"),
        [(1, second, None), (1, second, None), (2, second, "b")],
    )
    assert_rows_equal(
        get_latest_rows(log_df, "k"), [(1, second, None), (2, second, "b")]
    )
