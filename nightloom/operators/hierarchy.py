"""Resolve the root of each node in a parent-child hierarchy."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from nightloom.folders import new_checkpoint_path, materialize, materialize_measured
from nightloom.operators.keys import SALT, compute_key_stats, salt_join_sides
from nightloom.operators.merge import union_by_name


def find_roots(rows: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return the ``root``, ``depth`` and ``is_circular`` flag for each unique ``key``.

    A row whose parent is null or unknown is a root. Rows that never reach a root are flagged as
    circular and have a null root and depth.

    Uses pointer jumping: each iteration points every unresolved row at its ancestor's ancestor, so a
    chain of length n takes about log2(n) iterations, and only unresolved rows are rewritten. Depths
    are contiguous, so once an iteration resolves no rows, the rest are circular. Each iteration is
    checkpointed to the shared folder, which truncates the query plan and survives executor loss.
    """
    checkpoint_path = new_checkpoint_path(rows.sparkSession, "roots")
    edges = materialize(
        rows.selectExpr(f"{key} AS node", f"{parent_key} AS ancestor"),
        f"{checkpoint_path}/links",
    )
    children = edges.filter("ancestor IS NOT NULL")
    with_parent = _join_ancestors(
        children, edges.selectExpr("node AS ancestor", "true AS known"), "left"
    )
    state = union_by_name(
        edges.filter("ancestor IS NULL"), with_parent, fill_missing=True
    ).selectExpr(
        "node",
        "if(known, ancestor, node) AS ancestor",
        "if(known, 1L, 0L) AS hops",
        "known IS NULL AS done",
    )
    resolved_dfs = []
    metric_exprs = (
        expr("count_if(done) AS finished"),
        expr("count_if(NOT done) AS pending"),
    )
    for iteration in count():
        state, metrics = materialize_measured(
            state, f"{checkpoint_path}/step{iteration}", metric_exprs
        )
        resolved_dfs.append(state.filter("done"))
        pending = state.filter("NOT done")
        if not (metrics["finished"] and metrics["pending"]):
            break
        state = _advance_ancestors(pending, union_by_name(pending, *resolved_dfs))
    resolved = union_by_name(*resolved_dfs).selectExpr(
        f"node AS {key}", "ancestor AS root", "hops AS depth", "false AS is_circular"
    )
    return union_by_name(
        resolved,
        pending.selectExpr(f"node AS {key}", "true AS is_circular"),
        fill_missing=True,
    )


def _advance_ancestors(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestors = all_nodes.selectExpr(
        "node AS ancestor", "ancestor AS next", "hops AS more", "done AS arrives"
    )
    joined = _join_ancestors(pending, ancestors, "inner")
    return joined.selectExpr(
        "node", "next AS ancestor", "hops + more AS hops", "arrives AS done"
    )


def _join_ancestors(nodes: DataFrame, ancestors: DataFrame, how: str) -> DataFrame:
    """Join on ``ancestor``, salting any hot keys.

    Pointer jumping concentrates more and more nodes on the same ancestors, so skew is checked on every call.
    """
    if hot_keys := compute_key_stats(nodes, "ancestor").hot:
        nodes, ancestors = salt_join_sides(
            nodes, ancestors, "ancestor", hot_keys, col("node")
        )
        return nodes.join(ancestors, ["ancestor", SALT], how).drop(SALT)
    return nodes.join(ancestors, "ancestor", how)
