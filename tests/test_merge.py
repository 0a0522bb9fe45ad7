"""Tests for the merge operators and the materialized join."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from nightloom.functions.values import normalized_key
from nightloom.operators import merge
from nightloom.operators.keys import BROADCAST_BYTES
from nightloom.plans.rules import Compact
from tests.support.compare import assert_rows_equal

KEY_VALUE_SCHEMA = "k LONG, v STRING"


@pytest.mark.parametrize("key_bytes", [None, 100, BROADCAST_BYTES + 1])
def test_upsert_keeps_duplicate_and_null_keys(frame, key_bytes):
    base_df = frame(KEY_VALUE_SCHEMA, (1, "a"), (2, "b"), (None, "c"))
    delta_df = frame(KEY_VALUE_SCHEMA, (2, "x"), (2, "y"), (None, "z"))
    merged_df = merge.upsert(base_df, delta_df, ["k"], key_bytes=key_bytes)
    assert_rows_equal(
        merged_df, [(1, "a"), (None, "c"), (2, "x"), (2, "y"), (None, "z")]
    )


def test_upsert_with_missing_table_or_empty_or_identical_delta(frame):
    df = frame(KEY_VALUE_SCHEMA, (1, "a"), (1, "a"))
    assert_rows_equal(merge.upsert(None, df, ["k"]), df)
    assert_rows_equal(merge.upsert(df, frame(KEY_VALUE_SCHEMA), ["k"]), df)
    assert_rows_equal(merge.upsert(df, df, ["k"]), df)


def test_upsert_can_match_null_delta_key_as_zero(frame):
    merged_df = merge.upsert(
        frame("k LONG", 0, 1, None), frame("k LONG", None), ["k"], null_key_as=0
    )
    assert_rows_equal(merged_df, [1, None, None])


def test_upsert_compares_composite_key_columns_separately(frame):
    merged_df = merge.upsert(
        frame("a LONG, b LONG", (1, 23), (12, 3)),
        frame("a LONG, b LONG", (12, 3)),
        ["a", "b"],
    )
    assert_rows_equal(merged_df, [(1, 23), (12, 3)])


def test_normalized_key_ignores_case_and_surrounding_spaces(frame):
    ddl = "name STRING, day INT, v STRING"
    base_df = frame(ddl, (" Device ", 1, "p"), ("device", 1, "q"), ("device", 2, "p"))
    merged_df = merge.upsert(
        base_df, frame(ddl, ("device", 1, "r")), [normalized_key("name"), "day"]
    )
    assert_rows_equal(merged_df, [("device", 2, "p"), ("device", 1, "r")])


def test_replace_versions_deduplicates_only_retained_base_rows(frame):
    merged_df = merge.replace_versions(
        frame(KEY_VALUE_SCHEMA, (1, "a"), (1, "a"), (2, "b")),
        frame(KEY_VALUE_SCHEMA, (2, "x"), (2, "x")),
        ["k"],
    )
    assert_rows_equal(merged_df, [(1, "a"), (2, "x"), (2, "x")])


def test_upsert_latest_keeps_latest_extract_from_base_or_delta(frame):
    ddl = "k LONG, extract INT"
    base_df = frame(ddl, (1, 1), (2, 3), (3, 2), (4, 1))
    delta_df = frame(ddl, (1, 2), (1, 3), (2, 1), (3, 2), (5, 1), (5, 1))
    expected = [(1, 3), (2, 3), (3, 2), (3, 2), (4, 1), (5, 1), (5, 1)]
    assert_rows_equal(merge.upsert_latest(base_df, delta_df, "k", "extract"), expected)


def test_expand_to_groups_selects_all_rows_for_changed_keys(frame):
    df = frame(
        KEY_VALUE_SCHEMA,
        (1, "new"),
        (1, "old"),
        (1, None),
        (2, "old"),
        (None, "new"),
        (None, "old"),
    )
    assert_rows_equal(
        merge.expand_to_groups(df, col("v") == "new", "k"),
        [(1, "new"), (1, "old"), (1, None), (None, "new")],
    )


@pytest.mark.parametrize(
    ("delta", "options", "expected"),
    [
        ([7], {"cutoff": 5}, [1, 7]),
        ([], {"cutoff": 5}, [1]),
        ([7, None], {}, [1, 5, 7, None]),
        ([], {}, [1, 5, 9]),
        ([7], {"keep_nulls": True, "fallback": 5}, [1, 5, None, 7]),
        ([], {"keep_nulls": True, "fallback": 5}, [1, None]),
    ],
)
def test_replace_tail(frame, delta, options, expected):
    assert_rows_equal(
        merge.replace_tail(
            frame("t LONG", 1, 5, 9, None), frame("t LONG", *delta), "t", **options
        ),
        expected,
    )


@pytest.mark.parametrize("key_bytes", [100, BROADCAST_BYTES + 1])
def test_compaction_groups_null_keys_and_drops_other_columns(frame, key_bytes):
    base_df = frame("k LONG, t LONG", (1, 5), (None, 2), (2, None), (3, 1), (3, 2))
    delta_df = frame("k LONG, t LONG, other STRING", (1, 8, "x"), (None, 1, "y"))
    assert_rows_equal(
        Compact(("k",), "t").merge(base_df, delta_df, key_bytes),
        [(1, 8), (None, 2), (2, None), (3, 2)],
    )


def test_snapshot_keeps_rows_with_null_or_empty_arrays(frame):
    day = date(2024, 1, 1)
    deals_df = frame(
        "id INT, offers ARRAY<STRUCT<id: INT>>",
        (1, [{"id": 5}, None]),
        (2, []),
        (3, None),
    )
    snapshot_df = merge.build_snapshot(deals_df, "offers", {"id": "offer"}, day)
    assert snapshot_df.columns == ["snapshot_date", "id", "offer"]
    assert_rows_equal(
        snapshot_df, [(day, 1, 5), (day, 1, None), (day, 2, None), (day, 3, None)]
    )


LINES = "id INT, product INT, at LONG"
DETAILS = "product INT, at LONG, price INT"
