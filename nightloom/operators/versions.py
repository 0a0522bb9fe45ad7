"""Point-in-time reads of a table from a log of its row versions.

A version log has one row per version of a source row, dated by the first nightly run it was visible to.
The key and extract date are never null, and rows that share both are duplicates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lag, lead

from nightloom.functions.sql import identifier
from nightloom.operators.changes import (
    AnyAgeFilter,
    RowFilter,
    filter_by_bound,
    compute_lower_bound,
)

EXTRACT_DATE = "extract_date"


def filter_as_of(versions: DataFrame, as_of: date | None) -> DataFrame:
    """Return the versions extracted on or before ``as_of``, or all versions if it is None."""
    return (
        versions
        if as_of is None
        else versions.filter(f"{EXTRACT_DATE} <= DATE'{as_of}'")
    )


def drop_outdated(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    sequence: str = EXTRACT_DATE,
    few_keys: bool = False,
) -> DataFrame:
    """Drop rows whose key has a greater ``sequence`` in ``versions``, which must include the rows of ``df``.

    Uses an aggregate and an anti join instead of a window, so a heavily duplicated key is not shuffled
    to one task and filters on the result are still pushed down to the scan. Only changed keys are joined.
    Set ``few_keys`` to broadcast them, provided the key count has been measured to be small.
    """
    grouped = versions.groupBy(expr(f"struct({key} AS _key) AS _group"))
    sequence_bounds = grouped.agg(
        expr(f"min({sequence}) AS _oldest"), expr(f"max({sequence}) AS _newest")
    )
    changed_keys = sequence_bounds.filter("_oldest < _newest").selectExpr(
        "_group._key", "_newest"
    )
    is_outdated = expr(f"{key} = _key AND {sequence} < _newest")
    return df.join(
        broadcast(changed_keys) if few_keys else changed_keys, is_outdated, "left_anti"
    )


def get_state_as_of(
    versions: DataFrame,
    key: str,
    as_of: date | None = None,
    row_filter: RowFilter | None = None,
) -> DataFrame:
    """Return the latest rows per key as of a date, including duplicates, optionally filtered by ``row_filter``.

    Versions older than every matching row cannot supersede any, so filtering for recent changes shuffles only
    recent keys. Versions dated ``as_of`` are never superseded. For an ``AnyAgeFilter``, one earlier match is fetched
    first: the search for the oldest match is limited to dates before it, and the join is skipped if there is none.
    """
    visible_df = filter_as_of(versions, as_of)
    if row_filter is None:
        return drop_outdated(visible_df, visible_df, key)
    matched_df = row_filter(visible_df)
    earlier_df = matched_df.filter(
        isnotnull(EXTRACT_DATE) if as_of is None else col(EXTRACT_DATE) < as_of
    )
    max_lower_bound = date.max
    if isinstance(row_filter, AnyAgeFilter):
        sample_row = earlier_df.select(EXTRACT_DATE).first()
        if sample_row is None:
            return matched_df
        max_lower_bound = sample_row[EXTRACT_DATE]
        earlier_df = earlier_df.filter(col(EXTRACT_DATE) < max_lower_bound)
    candidates_df = filter_by_bound(
        visible_df,
        compute_lower_bound(earlier_df, EXTRACT_DATE, max_lower_bound),
        lambda lower_bound: col(EXTRACT_DATE) >= lower_bound,
    )
    return drop_outdated(matched_df, candidates_df, key)


def get_latest_rows(
    versions: DataFrame, key: str, as_of: date | None = None
) -> DataFrame:
    """Return the single latest row per key as of a date. Unused columns are pruned from the scan."""
    value_columns = [identifier(column) for column in versions.columns if column != key]
    latest_values = [
        expr(f"max_by({column}, {EXTRACT_DATE}) AS {column}")
        for column in value_columns
    ]
    return filter_as_of(versions, as_of).groupBy(key).agg(*latest_values)


def list_distinct_dates(df: DataFrame, column: str = EXTRACT_DATE) -> list[date]:
    """Return the distinct dates in a column, oldest first."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


def build_date_calendar(df: DataFrame) -> DataFrame:
    """Return each extract date with its ``previous_date`` and ``next_date``, windowing over distinct dates only."""
    window = Window.orderBy(EXTRACT_DATE)
    adjacent_dates = {
        "previous_date": lag(EXTRACT_DATE).over(window),
        "next_date": lead(EXTRACT_DATE).over(window),
    }
    return df.select(EXTRACT_DATE).distinct().withColumns(adjacent_dates)
