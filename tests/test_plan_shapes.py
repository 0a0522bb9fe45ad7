"""Tests for the physical plan properties that jobs need to scale to very large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from nightloom.catalogue import FEEDS
from nightloom.operators import hierarchy, keys, merge
from nightloom.operators.keys import BROADCAST_BYTES
from nightloom.operators.ordering import with_global_rank
from nightloom.operators.versions import get_state_as_of
from nightloom.plans.rules import Delta, Upsert
from nightloom.queries import documents, merges
from nightloom.session import get_scoped_session
from nightloom.sinks.layouts import partition_by_column, partition_by_id_range
from nightloom.sinks.table import Table
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.inputs import Inputs
from nightloom.sources.relational import VersionLog
from tests.support.compare import (
    assert_rows_equal,
    get_final_plan,
    get_last_write_plan,
    settings,
)

# Simulate a large table with a few thousand rows: disable auto-broadcast and lower the AQE skew thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Yield a version log in which a third of the rows share one key."""
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id DIV 4) AS k",
        "date_add(DATE'2024-01-01', int(id % 2)) AS extract_date",
        "md5(string(id)) AS v",
    )
    with settings(spark, LARGE_TABLE_CONF):
        yield df


def get_partition_row_counts(df) -> list[int]:
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


def test_upsert_uses_skew_join_for_hot_key(skewed):
    assert "skew=true" in get_final_plan(
        merge.upsert(skewed, skewed.filter("k % 2 = 0"), ["k"])
    )


def test_get_state_as_of_uses_skew_join_for_hot_key(skewed):
    plan = get_final_plan(get_state_as_of(skewed, "k"))
    assert "skew=true" in plan and "Window" not in plan


def test_global_rank_salts_large_ties(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = with_global_rank(skewed.repartition(64, "v"), ["k"])
        row_counts = get_partition_row_counts(ranked_df)
    assert sum(row_counts) == 60_000 and max(row_counts) < 60_000 / 4
    assert set(ranked_df.filter("k < 2").select("k", "sort_rank").collect()) == {
        (0, 1),
        (1, 20_003),
    }


def test_find_roots_salts_hot_ancestor_in_every_iteration(spark, monkeypatch):
    parent_expr = (
        "CASE WHEN id = 0 THEN NULL WHEN id < 4 THEN id - 1 ELSE 3 END AS parent"
    )
    tree_df = spark.range(40_000).selectExpr("id", parent_expr)
    row_counts = []
    materialize = hierarchy.materialize_measured

    def materialize_spy(df, *args):
        row_counts.append(get_partition_row_counts(df))
        return materialize(df, *args)

    monkeypatch.setattr(hierarchy, "materialize_measured", materialize_spy)
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        depth_counts = (
            hierarchy.find_roots(tree_df, "id", "parent")
            .groupBy("root", "depth")
            .count()
            .collect()
        )
    assert set(depth_counts) == {
        (0, 0, 1),
        (0, 1, 1),
        (0, 2, 1),
        (0, 3, 1),
        (0, 4, 39_996),
    }
    assert len(row_counts) > 2 and max(map(max, row_counts)) < 40_000 / 4


@pytest.mark.parametrize(
    ("key_bytes", "is_broadcast"),
    [(1000, True), (BROADCAST_BYTES + 1, False), (None, False)],
)
def test_keys_are_broadcast_only_when_known_to_fit_threshold(
    skewed, key_bytes, is_broadcast
):
    plan = get_final_plan(
        merge.upsert(skewed, skewed.filter("k = 5"), ["k"], key_bytes=key_bytes)
    )
    assert ("Broadcast" in plan, "hashpartitioning" in plan) == (
        is_broadcast,
        not is_broadcast,
    )


def test_all_feeds_are_validated_in_one_scan_without_python_udfs(spark, data_folders):
    plan = get_final_plan(documents.bad_record_budget(spark, str(data_folders[0])))
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("name", ["merchant", "app_event_lines", "conversions"])
def test_filtering_on_validation_result_does_not_reparse(spark, data_folders, name):
    feed = FEEDS[name]
    plan = get_final_plan(
        feed.cleaned(
            feed.source.check(feed.source.fetch(Inputs(spark, str(data_folders[0]))))
        )
    )
    assert plan.count(r"\G") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [("uninstalls", 0), ("store_stats", 0), ("mail_events", 1)],
)
def test_csv_is_parsed_once_in_jvm_and_python_only_unpacks_archives(
    spark, data_folders, name, python_steps
):
    feed = FEEDS[name]
    plan = get_final_plan(
        feed.cleaned(
            feed.source.check(feed.source.fetch(Inputs(spark, str(data_folders[0]))))
        )
    )
    assert (
        plan.count(r"\G") == 1
        and plan.count("Arrow") + plan.count("Python") == python_steps
    )


def test_upsert_reads_staged_delta_and_broadcasts_keys(spark, data_folders):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(merges.upsert_by_key(spark, str(data_folders[0])))
    assert plan.count("FileScan") == 4 and plan.count("BroadcastExchange") == 1


def test_date_filter_prunes_partitions(table, frame):
    for day in (1, 2):
        table.append(
            frame("day DATE, n INT", (date(2024, 1, day), day)),
            partition_by_column("day"),
        )
    plan = get_final_plan(table.read().filter(col("day") == date(2024, 1, 2)))
    assert "PartitionFilters: [isnotnull(day" in plan


def test_feed_in_one_split_of_shared_input_is_parsed_in_parallel(spark):
    num_splits = 2 * spark.sparkContext.defaultParallelism
    source = FEEDS["city_visit"].source
    # The documents are synthetic.
    dumps_df = spark.range(1000 * num_splits, numPartitions=num_splits).selectExpr(
        "if(id < 1000, 'city_visit', 'other') AS feed",
        "to_json(named_struct('cid', id)) AS doc",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        validated_df = source.check(
            source.fetch(Inputs(spark, tables={"document_dumps": dumps_df}))
        )
        rows = validated_df.select("cid", spark_partition_id()).collect()
    assert (
        sorted(cid for cid, _ in rows) == list(range(1000))
        and len({partition_id for _, partition_id in rows}) > 1
    )


@pytest.fixture
def sides(spark):
    """Return line items and their product details. Lines with k >= 50 are the most recently updated."""
    lines_df = spark.range(100).selectExpr(
        "id AS k", "id % 7 AS product", "id * 1000 AS at"
    )
    return lines_df, spark.range(7).selectExpr(
        "id AS product", "id * 1000 AS priced_at"
    )


def assert_refreshed_without_a_sort(warehouse: Warehouse) -> None:
    assert "Sort" not in get_last_write_plan(warehouse.spark)
    assert_rows_equal(warehouse.table("wide").read().select("k"), range(100))


def test_large_partition_is_written_by_multiple_tasks(table, skewed):
    table.replace(skewed, partition_by_column("extract_date"))
    assert len(table.read().inputFiles()) == 16 and table.read().count() == 60_000


def test_view_inputs_are_read_in_small_splits(spark, table, tmp_path):
    df = spark.range(400, numPartitions=40).selectExpr(
        "id", "DATE'2024-01-01' AS extract_date"
    )
    df.write.parquet(str(tmp_path / "log.parquet"))
    table.replace(df, partition_by_id_range("id", 10))
    session = get_scoped_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
        },
    )
    for input_df in (
        Table(session, table.path).read(),
        VersionLog("log", "id").read(Inputs(session, str(tmp_path))),
    ):
        row_counts = get_partition_row_counts(input_df)
        assert (
            sum(row_counts) == 400
            and max(row_counts) <= 160
            and input_df.sparkSession is session
        )


@pytest.mark.parametrize(("step", "is_shuffled"), [(3, False), (67, True)])
def test_table_is_shuffled_only_when_packed_ids_exceed_broadcast_limit(
    table, frame, monkeypatch, step, is_shuffled
):
    existing_keys = [*range(-300, 300), 0, 1, None, -(2**63), 2**63 - 2, 2**63 - 1]
    incoming_keys = [
        *range(-200 * step, 200 * step, step),
        0,
        None,
        -(2**63),
        2**63 - 1,
    ]
    rule = Upsert(("k",), layout=partition_by_id_range("k", width=100, count=4))
    ddl = "k BIGINT, v STRING"
    table.replace(frame(ddl, *[(key, "old") for key in existing_keys]), rule.layout)
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 2000)
    with settings(table.spark, LARGE_TABLE_CONF):
        rule.write(table, Delta(frame(ddl, *[(key, "new") for key in incoming_keys])))
    assert ("SortMergeJoin" in get_last_write_plan(table.spark)) == is_shuffled
    unmatched_rows = [
        (key, "old") for key in existing_keys if key is None or key not in incoming_keys
    ]
    assert_rows_equal(
        table.read(), [*unmatched_rows, *[(key, "new") for key in incoming_keys]]
    )
