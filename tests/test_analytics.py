"""Edge-case tests for ranking, hierarchy traversal, clustering and table validation."""

from random import Random

import pytest

from nightloom.analytics.clusters import cluster_positions
from nightloom.analytics.durations import predict_durations
from nightloom.analytics.profiles import find_hot_keys
from nightloom.analytics.validation import validate_table
from nightloom.operators.hierarchy import find_roots
from nightloom.operators.ordering import sort_rows, with_global_rank
from tests.support.clusters import assert_valid_clusters
from tests.support.compare import assert_rows_equal, settings


def test_global_rank_and_sort_order_across_partitions(spark, frame):
    rng = Random(1)
    pairs = [
        (rng.choice([None, *range(20)]), rng.choice([None, 1, 2])) for _ in range(400)
    ] + [(7, 1)] * 200

    def nulls_first_key(pair: tuple) -> tuple:
        return tuple(-1 if value is None else value for value in pair)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = sort_rows(
            with_global_rank(frame("a INT, b INT", *pairs), ["a", "b"]), ["a", "b"]
        ).collect()
    sorted_pairs = sorted(pairs, key=nulls_first_key)
    assert [tuple(row) for row in ranked_rows] == [
        (sorted_pairs.index(pair) + 1, *pair) for pair in sorted_pairs
    ]


def test_find_roots_resolves_long_chain_and_flags_cycles(frame):
    chain = [(node, node - 1) for node in range(300)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1001)]
    roots_df = find_roots(
        frame("id LONG, parent LONG", *chain, *cycles, (2000, None)), "id", "parent"
    )
    chain_roots = [(node, 0, node, False) for node, _ in chain]
    assert_rows_equal(
        roots_df,
        [
            *chain_roots,
            (2000, 2000, 0, False),
            *[(node, None, None, True) for node, _ in cycles],
        ],
    )


@pytest.mark.parametrize(
    "weights",
    [
        {(1.0, 1.0): 5, (2.0, -2.0): 1},
        {
            (-179.0, -89.0): 1,
            **{(77 + step / 1e6, 12.0): 1 + step for step in range(20)},
        },
        {
            (10.0 * group + step / 100, 5.0): 10**group
            for group in range(4)
            for step in range(10)
        },
    ],
    ids=[
        "fewer positions than clusters",
        "nearly all in one grid cell",
        "very unequal weights",
    ],
)
def test_clusters_are_never_empty(frame, weights):
    positions_df = frame(
        "longitude DOUBLE, latitude DOUBLE, ping_count LONG",
        *[(*coords, pings) for coords, pings in weights.items()],
    )
    assert_valid_clusters(
        [row.asDict() for row in cluster_positions(positions_df, 4).collect()],
        weights,
        4,
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 ELSE id END AS k"
    )
    estimates = {
        row.key_value: row.row_estimate for row in find_hot_keys(df, "k").collect()
    }
    assert estimates == {
        "-1": pytest.approx(100_000, abs=1500),
        "-2": pytest.approx(3031, abs=1500),
    }


def test_unseen_task_type_falls_back_to_overall_median(frame):
    ddl = "data_object STRING, etl_task STRING, actual_seconds LONG"
    training_df = frame(ddl, ("a", "load", 10), ("a", "load", 20), ("b", "load", 1000))
    tasks_df = frame(ddl, ("a", "load", 1), ("new", "load", 2))
    assert_rows_equal(
        predict_durations(training_df, tasks_df).select("predicted_seconds"),
        [15.0, 20.0],
    )
    assert_rows_equal(
        predict_durations(training_df.limit(0), tasks_df).select("predicted_seconds"),
        [0.0, 0.0],
    )


def test_validation_distinguishes_load_errors_from_late_commits(frame):
    ddl = "k LONG, at LONG, a STRING, b STRING"
    source_df = frame(
        ddl,
        *[
            (key, ts, "x", None)
            for key, ts in {1: 9, 2: 9, 4: 9, 5: 1, 6: None, 7: 9}.items()
        ],
    )
    target_rows = [
        (2, 9, None, "x"),
        (3, 9, "x", None),
        (4, 9, "x", None),
        (4, 9, "x", None),
        (6, None, "y", None),
        (7, 9, "x", None),
    ]
    checks_df = validate_table(source_df, frame(ddl, *target_rows), ["k"], {"at": 5})
    assert_rows_equal(
        checks_df.select("check_name", "status", "failed_keys", "first_failed_key"),
        [
            ("changed_keys_arrived", "error", 1, 1),
            ("changed_keys_match", "error", 1, 2),
            ("no_unknown_keys", "error", 1, 3),
            ("no_rows_lost_or_doubled", "error", 1, 4),
            ("older_keys_arrived", "warning", 1, 5),
            ("older_keys_match", "warning", 1, 6),
        ],
    )


def test_validation_compares_composite_key_columns_separately(frame):
    ddl = "shop LONG, code STRING, at LONG"
    source_df = frame(ddl, (1, "23", 9), (1, "A", 9))
    target_df = frame(ddl, (12, "3", 9), (1, "A", 9))
    failed_df = validate_table(
        source_df, target_df, ["shop", "lower(code)"], {"at": 5}
    ).filter("status <> 'passed'")
    assert {
        check.check_name: tuple(check.first_failed_key) for check in failed_df.collect()
    } == {
        "changed_keys_arrived": (1, "23"),
        "no_unknown_keys": (12, "3"),
    }
