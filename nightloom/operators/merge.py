"""Strategies for merging a delta into a table.

Unless documented otherwise, the result is the retained base rows plus the entire delta. Delta rows
replace whole base rows without comparing timestamps, and duplicates in the delta are preserved.
A ``base`` of None means the table does not exist yet.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, isnull, lit

from nightloom.operators.changes import compute_lower_bound
from nightloom.operators.keys import (
    can_broadcast,
    select_join_keys,
    compute_key_stats,
    build_id_bitmap,
    semi_join,
)
from nightloom.operators.reshape import flatten_repeated
from nightloom.operators.versions import drop_outdated


def union_by_name(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def anti_join(
    base: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    null_key_as: int | None = None,
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the rows of ``base`` whose key is not in ``delta``.

    Keys are columns or SQL expressions and are compared pairwise. Null keys never match, unless
    ``null_key_as`` provides a value to substitute for nulls in the delta.

    If ``key_bytes``, the measured size of the delta's keys, is small enough, the keys are broadcast
    and ``base`` is not shuffled. Otherwise Spark chooses the join strategy.
    """
    key_exprs = (
        keys
        if null_key_as is None
        else [f"coalesce({key}, {null_key_as})" for key in keys]
    )
    aliased_keys = [f"{expr} AS _key_{index}" for index, expr in enumerate(key_exprs)]
    join_condition = " AND ".join(
        f"{key} = _key_{index}" for index, key in enumerate(keys)
    )
    return base.join(
        select_join_keys(delta, aliased_keys, key_bytes),
        F.expr(join_condition),
        "left_anti",
    )


def upsert(
    base: DataFrame | None,
    delta: DataFrame,
    keys: Sequence[str],
    null_key_as: int | None = None,
    key_bytes: int | None = None,
) -> DataFrame:
    """Insert the delta, replacing all base rows with a matching key. Keys need not be unique on either side."""
    return (
        delta
        if base is None
        else union_by_name(anti_join(base, delta, keys, null_key_as, key_bytes), delta)
    )


def upsert_with_bitmap(base: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Upsert by an integer id without shuffling ``base``. The delta's id bitmap must be small enough to broadcast."""
    bitmap, join_condition = build_id_bitmap(delta, key)
    return union_by_name(
        base.join(broadcast(bitmap), join_condition, "left_anti"), delta
    )


def upsert_latest(
    base: DataFrame | None,
    delta: DataFrame,
    key: str,
    sequence_column: str,
    key_bytes: int | None = None,
) -> DataFrame:
    """Merge a delta that may contain multiple extracts or a partial extract, in any order.

    For each key in the delta, keep all rows with the highest ``sequence_column``, from either base or delta.
    """
    rows = delta
    versions = delta.select(key, sequence_column)
    if base is not None:
        base_versions = semi_join(
            base.select(key, sequence_column), delta, key, key_bytes
        )
        rows = union_by_name(base, delta)
        versions = union_by_name(base_versions, versions)
    return drop_outdated(
        rows, versions, key, sequence_column, few_keys=can_broadcast(key_bytes)
    )


def expand_to_groups(rows: DataFrame, is_changed: Column, group_key: str) -> DataFrame:
    """Return the changed rows and all other rows in their groups, so that replacing a group loses no rows."""
    changed_rows = rows.filter(is_changed)
    group_rows = semi_join(
        rows,
        changed_rows,
        group_key,
        compute_key_stats(changed_rows, group_key).key_bytes,
    )
    return union_by_name(group_rows, changed_rows.filter(isnull(group_key)))


def replace_versions(
    base: DataFrame | None,
    delta: DataFrame,
    keys: Sequence[str],
    key_bytes: int | None = None,
) -> DataFrame:
    """Upsert the delta and deduplicate the retained base rows. The delta is not deduplicated."""
    return (
        delta
        if base is None
        else union_by_name(
            anti_join(base, delta, keys, key_bytes=key_bytes).distinct(), delta
        )
    )


def replace_tail(
    base: DataFrame | None,
    delta: DataFrame,
    time: str,
    cutoff: int | None = None,
    *,
    fallback: int | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Replace all rows at or after a cutoff with the delta, for a log table that has no key.

    ``cutoff`` defaults to the delta's earliest timestamp, then to ``fallback``. If none is available, all
    timestamped rows are kept. Base rows with a null timestamp are dropped unless ``keep_nulls`` is set.
    """
    if base is None:
        return delta
    if cutoff is None:
        before_cutoff = coalesce(
            col(time) < compute_lower_bound(delta, time, fallback).scalar(),
            isnotnull(time),
        )
    else:
        before_cutoff = col(time) < cutoff
    return union_by_name(
        base.filter(before_cutoff | isnull(time) if keep_nulls else before_cutoff),
        delta,
    )


def max_time_per_group(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the latest timestamp for each key. Null keys are grouped together; other columns are dropped."""
    return rows.groupBy(*keys).agg(F.max(time).alias(time))


def compact(
    base: DataFrame | None, delta: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Append the delta, then keep one row per key with its latest timestamp. ``base`` may have duplicate keys."""
    dfs = [df.select(*keys, time) for df in (base, delta) if df is not None]
    return max_time_per_group(union_by_name(*dfs), keys, time)


def build_snapshot(
    current: DataFrame,
    array_column: str,
    aliases: Mapping[str, str],
    snapshot_date: date,
    date_column: str = "snapshot_date",
) -> DataFrame:
    """Build a dated snapshot with one row per element of ``array_column`` and ``date_column`` as the first column."""
    return flatten_repeated(current, array_column, aliases).select(
        lit(snapshot_date).alias(date_column), "*"
    )
