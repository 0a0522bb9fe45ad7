"""Data quality and schema drift reports that compare the JSON feeds with their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightloom.functions.json_text import parse_object
from nightloom.functions.sql import string, string_array
from nightloom.operators.conform import validate_documents
from nightloom.operators.properties import NameRules, property_names
from nightloom.operators.quality import get_invalid_rows, record_counts
from nightloom.schema import DocumentSchema, as_struct


def check_dump_error_budgets(
    lines: DataFrame, schemas: Mapping[str, DocumentSchema], budgets: Mapping[str, int]
) -> DataFrame:
    """Count total and invalid lines per dump, and check the invalid count against the feed's error budget (default 0)."""
    budget = _case_by_feed(
        {feed: f"{max_errors}L" for feed, max_errors in budgets.items()}, "0L"
    )
    dump_counts = (
        validate_documents(lines, schemas)
        .groupBy("feed", "extract_date")
        .agg(*record_counts())
    )
    return dump_counts.selectExpr(
        "feed",
        "extract_date",
        "good_count + bad_count AS total_lines",
        "bad_count AS bad_lines",
        f"{budget} AS budget",
        f"bad_count <= {budget} AS accepted",
        f"if(bad_count <= {budget}, good_count, 0) AS loaded_lines",
    )


def find_invalid_documents(
    lines: DataFrame, schemas: Mapping[str, DocumentSchema]
) -> DataFrame:
    """Return every invalid line unchanged, with the ``reason`` and the top-level ``bad_fields``."""
    metadata_columns = [column for column in lines.columns if column != "doc"]
    return get_invalid_rows(
        validate_documents(lines, schemas), metadata_columns
    ).withColumnRenamed("raw", "doc")


def detect_schema_drift(
    lines: DataFrame, schemas: Mapping[str, DocumentSchema]
) -> DataFrame:
    """Return the undeclared top-level fields that loads drop, with their counts and first and last seen dates."""
    declared_fields = {
        feed: string_array(as_struct(schema.fields).names)
        for feed, schema in schemas.items()
    }
    fields = lines.selectExpr(
        "feed", "extract_date", f"explode({parse_object('doc')}) AS (field_name, value)"
    )
    undeclared_fields = fields.filter(
        f"NOT array_contains({_case_by_feed(declared_fields, string_array([]))}, field_name)"
    )
    return undeclared_fields.groupBy("feed", "field_name").agg(
        expr("count(*) AS line_count"),
        expr("count(value) AS non_null_count"),
        expr("min(extract_date) AS first_seen"),
        expr("max(extract_date) AS last_seen"),
    )


def property_inventory(lines: DataFrame, rules: NameRules) -> DataFrame:
    """List each raw property name with its normalized name, and count the lines that contain it and that retain it."""
    grouped_names = property_names(lines, rules).groupBy("raw_name", "clean_name")
    return grouped_names.agg(
        expr("count(*) AS line_count"), expr("count_if(kept) AS kept_count")
    )


def _case_by_feed(values: Mapping[str, str], default: str) -> str:
    branches = " ".join(
        f"WHEN {string(feed)} THEN {value}" for feed, value in values.items()
    )
    return f"CASE feed {branches} ELSE {default} END" if values else default
