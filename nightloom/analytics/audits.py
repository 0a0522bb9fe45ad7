"""Audit the effects and missed changes of cursor-based incremental loads, using the source's version log.

The audits do not replay the loads. Each first aggregates the log to one row per key and extract date, so its
windows span at most one row per date, regardless of how many duplicates a key has.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, expr, lag, lit

from nightloom.clock import CURSOR_OVERLAP_SECONDS, FULL_LOAD_FLOOR
from nightloom.functions.times import run_start_epoch_col, scale_epoch
from nightloom.operators.changes import fetch_high_water_marks, exceeds_marks
from nightloom.operators.join_view import JoinView, build_view, join_fan_out
from nightloom.operators.keys import select_distinct, compute_key_stats
from nightloom.operators.versions import (
    EXTRACT_DATE,
    get_latest_rows,
    build_date_calendar,
)


def find_missed_changes(
    versions: DataFrame, key: str, cursor_columns: Sequence[str]
) -> DataFrame:
    """Return the keys that nightly loads left ``missing`` or ``stale``, compared with a full reload.

    Cursors only move forward, so a version is either loaded on its first extract date or never.
    """
    previous_start = coalesce(
        run_start_epoch_col(col("previous_date")), lit(FULL_LOAD_FLOOR)
    )
    cursor = scale_epoch(previous_start - CURSOR_OVERLAP_SECONDS, "ms")
    # The calendar has one row per extract date, so it is small enough to broadcast.
    cursors = broadcast(
        build_date_calendar(versions).select(EXTRACT_DATE, cursor.alias("_cursor"))
    )
    is_loaded = " OR ".join(f"{column} > _cursor" for column in cursor_columns)
    key_dates = versions.join(cursors, EXTRACT_DATE).groupBy(col(key).alias("row_key"))
    key_dates = key_dates.agg(
        expr(f"max({EXTRACT_DATE}) FILTER (WHERE {is_loaded}) AS loaded_date"),
        expr(f"max({EXTRACT_DATE}) AS newest_date"),
    )
    return key_dates.filter("loaded_date IS DISTINCT FROM newest_date").selectExpr(
        "row_key",
        "if(loaded_date IS NULL, 'missing', 'stale') AS problem",
        "loaded_date",
        "newest_date",
    )


def compute_upsert_stats(versions: DataFrame, key: str) -> DataFrame:
    """Count the keys and rows inserted, replaced and retained when each extract is upserted as one delta."""
    row_counts = versions.groupBy(key, EXTRACT_DATE).agg(expr("count(*) AS copies"))
    upserts = row_counts.withColumn(
        "replaced", lag("copies").over(Window.partitionBy(key).orderBy(EXTRACT_DATE))
    )
    daily_stats = upserts.groupBy(EXTRACT_DATE).agg(
        expr("sum(copies) AS delta_rows"),
        expr("count_if(replaced IS NULL) AS inserted_keys"),
        expr("count(replaced) AS updated_keys"),
        expr("coalesce(sum(replaced), 0) AS replaced_rows"),
    )
    table_rows = f"sum(delta_rows - replaced_rows) OVER (ORDER BY {EXTRACT_DATE})"
    return daily_stats.selectExpr(
        "*",
        f"{table_rows} - delta_rows AS surviving_rows",
        f"{table_rows} AS table_rows",
    )


def evaluate_cursor_overlaps(
    versions: DataFrame,
    key: str,
    cursor_columns: Sequence[str],
    replica_date: date,
    overlaps: Sequence[int],
) -> DataFrame:
    """For each cursor overlap, count what one poll would load into a replica as of ``replica_date``, and what it would miss."""
    row_counts = versions.groupBy(key, EXTRACT_DATE, *cursor_columns).agg(
        expr("count(*) AS copies")
    )
    replica_filter = f"FILTER (WHERE {EXTRACT_DATE} <= DATE'{replica_date}')"
    key_stats = row_counts.groupBy(key).agg(
        *[
            expr(f"max_by({column}, {EXTRACT_DATE}) AS {column}")
            for column in cursor_columns
        ],
        expr(f"max_by(copies, {EXTRACT_DATE}) AS source_copies"),
        expr(
            f"coalesce(max_by(copies, {EXTRACT_DATE}) {replica_filter}, 0) AS replica_copies"
        ),
        expr(f"max({EXTRACT_DATE}) > DATE'{replica_date}' AS is_behind"),
    )
    marks = fetch_high_water_marks(
        get_latest_rows(
            versions.select(key, EXTRACT_DATE, *cursor_columns), key, replica_date
        ),
        cursor_columns,
    )
    poll_exprs = []
    for overlap in overlaps:
        adjusted_marks = {
            column: None if mark is None else mark - overlap
            for column, mark in marks.items()
        }
        loaded_flag = f"_taken_{overlap}"
        key_stats = key_stats.withColumn(
            loaded_flag, exceeds_marks(key_stats, adjusted_marks).eqNullSafe(True)
        )
        poll_exprs.append(
            f"""named_struct(
                'overlap_ms', {overlap}L,
                'delta_rows', coalesce(sum(if({loaded_flag}, source_copies, 0)), 0),
                'replica_rows', coalesce(sum(if({loaded_flag}, source_copies, replica_copies)), 0),
                'missing_keys', count_if(NOT {loaded_flag} AND replica_copies = 0),
                'stale_keys', count_if(NOT {loaded_flag} AND replica_copies > 0 AND is_behind))"""
        )
    return key_stats.selectExpr(f"array({', '.join(poll_exprs)}) AS polls").selectExpr(
        "inline(polls)"
    )


def find_stale_view_rows(
    view: JoinView,
    lines: DataFrame,
    details: DataFrame,
    detail_key: str,
    build_date: date,
) -> DataFrame:
    """Return the rows where a view built on ``build_date`` and refreshed once differs from a full rebuild.

    ``lines`` and ``details`` are version logs. The refresh brings a line up to date if it reaches the
    view's high-water marks and still joins to a detail row, so only the remaining lines are compared.
    """
    audit_columns = (
        f"line.{view.key}",
        f"detail.{detail_key}",
        f"line.{EXTRACT_DATE} AS line_date",
        f"detail.{EXTRACT_DATE} AS detail_date",
        *[f"line.{cursor}" for cursor in view.cursors],
    )
    lines = lines.select(view.key, EXTRACT_DATE, view.on, *view.cursors)
    details = details.select(detail_key, EXTRACT_DATE, view.on)
    hot_keys = compute_key_stats(lines, view.on).hot

    def build_view_as_of(as_of_date: date | None) -> DataFrame:
        snapshots = get_latest_rows(lines, view.key, as_of_date), get_latest_rows(
            details, detail_key, as_of_date
        )
        return build_view(
            replace(view, columns=audit_columns, detail_cursors=()),
            *snapshots,
            hot_keys,
        )

    stored = build_view_as_of(build_date)
    rebuilt = build_view_as_of(None)
    is_refreshed = exceeds_marks(
        rebuilt,
        fetch_high_water_marks(stored, view.cursors, view.overlap),
        inclusive=True,
    ).eqNullSafe(True)
    unrefreshed_stored = stored.join(
        select_distinct(rebuilt.filter(is_refreshed), [view.key]), view.key, "left_anti"
    )
    unrefreshed_rebuilt = rebuilt.filter(~is_refreshed)
    comparison = unrefreshed_stored.alias("stored").join(
        unrefreshed_rebuilt.alias("rebuilt"), [view.key, detail_key], "full"
    )
    problem_expr = """CASE WHEN stored.line_date IS NULL THEN 'missing'
                      WHEN rebuilt.line_date IS NULL THEN 'extra'
                      WHEN stored.line_date <> rebuilt.line_date THEN 'stale_line'
                      WHEN stored.detail_date <> rebuilt.detail_date THEN 'stale_bom' END"""
    return comparison.selectExpr(
        view.key, detail_key, f"{problem_expr} AS problem"
    ).filter("problem IS NOT NULL")


def find_join_key_issues(lines: DataFrame, boms: DataFrame, join_key: str) -> DataFrame:
    """Return the join keys that have no bill of materials, have no order line, or fan out."""
    problem_expr = """CASE WHEN detail_count = 0 THEN 'no_bom'
                      WHEN line_count = 0 THEN 'no_line'
                      WHEN detail_count > 1 THEN 'fan_out' END"""
    counts = join_fan_out(lines, boms, join_key)
    classified = counts.selectExpr(
        join_key,
        f"{problem_expr} AS problem",
        "line_count",
        "detail_count AS bom_count",
        "joined_rows",
    )
    return classified.filter("problem IS NOT NULL")
