"""Approximate profiles of large tables. Each task keeps a small sketch, and only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, date_sub, expr, isnotnull

from nightloom.functions.sql import string
from nightloom.functions.times import run_start_epoch_col, scale_epoch
from nightloom.operators.changes import filter_by_bound
from nightloom.operators.versions import EXTRACT_DATE

# 2^15 registers give distinct counts a standard error of about 0.6%.
_HLL_BITS = 15
# The rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# Tracking this many values keeps the count error of a frequent value below 0.05% of all rows.
_TRACKED_VALUES = 10_000


def profile_extracts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts, and daily and cumulative distinct estimates, per extract date and column."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    profile_exprs = [
        f"""named_struct('column_name', {string(column)}, 'null_count', count_if({column} IS NULL),
                'sketch', hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_BITS}))"""
        for column in columns
    ]
    daily_profiles = df.groupBy(EXTRACT_DATE).agg(
        expr("count(*) AS row_count"), expr(f"array({', '.join(profile_exprs)}) AS p")
    )
    cumulative_sketch = (
        f"hll_union_agg(sketch) OVER (PARTITION BY column_name ORDER BY {EXTRACT_DATE})"
    )
    return daily_profiles.selectExpr(EXTRACT_DATE, "row_count", "inline(p)").selectExpr(
        EXTRACT_DATE,
        "column_name",
        "row_count",
        "null_count",
        "hll_sketch_estimate(sketch) AS distinct_estimate",
        f"hll_sketch_estimate({cumulative_sketch}) AS cumulative_estimate",
    )


def commit_lateness(
    versions: DataFrame,
    key: str,
    cursor_columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return percentiles of the lag between a late-arriving version's timestamp and the start of the run that missed it.

    The first extract is a full load, so none of its rows count as late.
    """
    previous_start = scale_epoch(run_start_epoch_col(date_sub(EXTRACT_DATE, 1)), "ms")
    lateness = previous_start - array_max(array(*cursor_columns))
    incremental_versions = filter_by_bound(
        versions,
        versions.agg(F.min(EXTRACT_DATE)),
        lambda first_date: col(EXTRACT_DATE) > first_date,
    )
    late_versions = (
        incremental_versions.select(key, EXTRACT_DATE, lateness.alias("lateness"))
        .filter("lateness >= 0")
        .distinct()
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary = late_versions.selectExpr(
        "count(*) AS late_rows",
        f"percentile_approx(lateness, array({fractions}), {_QUANTILE_ACCURACY}) AS quantiles",
    )
    return summary.selectExpr(
        "late_rows", "posexplode(quantiles) AS (place, lateness_ms)"
    ).selectExpr(
        f"array({', '.join(map(str, percentiles))})[place] AS percentile",
        "late_rows",
        "lateness_ms",
    )


def find_hot_keys(df: DataFrame, column: str, min_fraction: float = 0.01) -> DataFrame:
    """Return the values found in at least ``min_fraction`` of a column's non-null rows. May include some just below it."""
    threshold = min_fraction * 0.75
    summary = df.filter(isnotnull(column)).selectExpr(
        "count(*) AS total_rows",
        f"approx_top_k({column}, {int(2 / min_fraction)}, {_TRACKED_VALUES}) AS top",
    )
    hot_keys = summary.selectExpr("total_rows", "inline(top)").filter(
        f"count >= total_rows * {threshold}D"
    )
    return hot_keys.selectExpr(
        "CAST(item AS STRING) AS key_value", "total_rows", "count AS row_estimate"
    )
