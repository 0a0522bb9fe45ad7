"""Tests for schema validation and casting. The input lines are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, date, datetime

import pytest

from nightloom.operators.conform import conform_documents
from nightloom.operators.quality import LoadRefused, enforce_error_budget
from nightloom.schema import DocumentSchema, as_struct, schema_from_fields
from tests.support.compare import assert_rows_equal

VALID_CASTS = {
    "BIGINT": {
        '"5"': 5,
        "-2.0": -2,
        "9007199254740993.0": 9007199254740993,
        '{ "$numberLong" : "-9223372036854775808" }': -(2**63),
        "null": None,
    },
    "DOUBLE": {"1e-2": 0.01, '"1601.00"': 1601.0, '{"$numberLong":"4"}': 4.0},
    "STRING": {
        "1.50": "1.50",
        "1E3": "1E3",
        "false": "false",
        '"=1"': "=1",
        '""': "",
        '{"$oid":"00ab"}': "00ab",
        r'"{\"$oid\": \"x\"}, \"n\": 2.0,"': '{"$oid": "x"}, "n": 2.0,',
        r'"é\\"': "é\\",
    },
    "BOOLEAN": {"true": True, "false": False},
    "DATE": {'"2024-02-29"': date(2024, 2, 29)},
    "TIMESTAMP": {'"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30, tzinfo=UTC)},
    "ARRAY<ARRAY<BIGINT>>": {'[["1",2.0],null,[]]': [[1, 2], None, []]},
    "ARRAY<STRUCT<a: BIGINT NOT NULL>>": {
        '[{"a":1,"b":[]},null]': [{"a": 1}, None],
        "[]": [],
    },
}
INVALID_CASTS = {
    "BIGINT": [
        "1.5",
        "9223372036854775808",
        '" 1"',
        '"1\\n"',
        '""',
        "true",
        "[1]",
        '{"$numberLong":5}',
    ],
    "DOUBLE": ['"NaN"', '"1d"', '"0x10"', "true"],
    "STRING": ["{}", '["a"]', '{"$oid":"a","b":1}'],
    "BOOLEAN": ['"true"', "1"],
    "DATE": ['"2023-02-29"', '"2024"', '"2024-02-29 00:00:00"'],
    "TIMESTAMP": ['"2024-01-01 24:00:00"', '"2024-01-01T00:00:00"', "0"],
    "ARRAY<ARRAY<BIGINT>>": ["[1]", '[["x"]]', '"[[1]]"'],
    "ARRAY<STRUCT<a: BIGINT NOT NULL>>": ['[{"A":1}]', '{"a":1}', '[{"a":1},5]', '""'],
}


@pytest.mark.parametrize("sql_type", VALID_CASTS)
def test_casts_valid_values_and_rejects_invalid_values(frame, sql_type):
    json_values = [*VALID_CASTS[sql_type], *INVALID_CASTS[sql_type]]
    lines_df = frame(
        "written STRING, doc STRING",
        *[(text, f'{{"v": {text}}}') for text in json_values],
    )
    conformed_df = conform_documents(lines_df, DocumentSchema(f"v {sql_type}"))
    valid_df, invalid_df = enforce_error_budget(
        conformed_df, budget=100, carry=["written"]
    )
    assert_rows_equal(valid_df, VALID_CASTS[sql_type].items())
    assert_rows_equal(
        invalid_df,
        [(text, "misfit", "v", f'{{"v": {text}}}') for text in INVALID_CASTS[sql_type]],
    )


def test_document_must_be_single_well_formed_json_object(frame):
    invalid_lines = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        "{'a':1}",
        '{"a":01}',
        "{1:2}",
        '{"a":{\f"$numberLong":"1"}}',
        '{"a":"\\x"}',
        '{"a":',
    ]
    conformed_df = conform_documents(
        frame("doc STRING", *invalid_lines, "[" * 100_000), DocumentSchema("a BIGINT")
    )
    assert_rows_equal(
        conformed_df.select("_reason", "_bad_fields").distinct(), [("not_json", None)]
    )


def test_reports_all_invalid_fields_in_sorted_order(frame):
    schema = DocumentSchema(
        "b BIGINT NOT NULL, a STRUCT<x: BOOLEAN>, Z DATE, fine STRING"
    )
    conformed_df = conform_documents(
        frame("doc STRING", '{"B": 1, "a": {"x": 0}, "Z": 1, "fine": "yes"}'), schema
    )
    assert_rows_equal(conformed_df.select("_bad_fields", "fine"), [("Z,a,b", "yes")])


def test_parses_very_long_line_without_truncation(frame):
    text = 'quote " and \\ ' * 200_000
    numbers = list(range(100_000))
    lines_df = frame("doc STRING", json.dumps({"text": text, "numbers": numbers}))
    (row,) = conform_documents(
        lines_df, DocumentSchema("text STRING, numbers ARRAY<BIGINT>")
    ).collect()
    assert (row.text, row.numbers, row._reason) == (text, numbers, None)


def test_embedded_document_must_be_json_string_matching_schema(frame):
    schema = DocumentSchema("p STRUCT<n: BIGINT NOT NULL>", embedded=("p",))
    payloads = {
        '{"n": {"$numberLong": "7"}}': (7, None),
        '{"m": 1}': (None, "p"),
        "{": (None, "p"),
        None: (None, None),
    }
    lines_df = frame(
        "doc STRING", *[json.dumps({"p": payload}) for payload in [*payloads, {"n": 7}]]
    )
    assert_rows_equal(
        conform_documents(lines_df, schema).select("p.n", "_bad_fields"),
        [*payloads.values(), (None, "p")],
    )


def test_error_budget_is_max_bad_records_allowed(frame):
    conformed_df = conform_documents(
        frame("doc STRING", '{"a":1}', "x", '{"a":"y"}'), DocumentSchema("a BIGINT")
    )
    assert_rows_equal(enforce_error_budget(conformed_df, 2)[0], [1])
    with pytest.raises(LoadRefused, match="2 bad records"):
        enforce_error_budget(conformed_df, 1)


def test_field_types_and_modes_are_case_insensitive(spark):
    fields = [
        {"name": "id", "type": "integer", "mode": "Required"},
        {
            "name": "tags",
            "type": "RECORD",
            "mode": "repeated",
            "fields": [{"name": "weight", "type": "Float"}],
        },
    ]
    assert schema_from_fields(fields) == as_struct(
        "id BIGINT NOT NULL, tags ARRAY<STRUCT<weight: DOUBLE>>"
    )


@pytest.mark.parametrize(
    "field",
    [{"name": "a", "type": "MONEY"}, {"name": "a", "type": "DATE", "mode": "OFTEN"}],
)
def test_unknown_types_and_modes_are_rejected(field):
    with pytest.raises(ValueError, match="unknown"):
        schema_from_fields([field])
