"""Tests for the read consistency of published tables during and after writes."""

from contextlib import nullcontext
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from nightloom.plans.rules import Delta, Upsert
from nightloom.sinks import table as table_module
from nightloom.sinks.layouts import (
    TimeRangeBuckets,
    partition_by_column,
    partition_by_id_range,
)
from tests.support.compare import assert_rows_equal, get_last_write_plan
from tests.support.faults import SimulatedCrash, failing_rename

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_unwritten_table_does_not_exist(table):
    assert (
        not table.exists()
        and table.read_if_exists() is None
        and table.mark("any") is None
    )
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_overwrite_its_source_table(table, frame):
    table.replace(frame("n LONG", 1, 2))
    existing_df = table.read()
    table.replace(existing_df.selectExpr("n * 10 AS n"))
    assert_rows_equal(table.read(), [10, 20])


def test_failed_write_is_not_visible_to_readers(spark, table, frame):
    table.replace(frame("n LONG", 1), marks={"cursor": 1})
    failing_df = spark.range(1000, numPartitions=4).selectExpr(
        "if(id = 999, raise_error('disk full'), id) AS n"
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df, marks={"cursor": 2})
    assert table.mark("cursor") == 1
    table.append(frame("n LONG", 2))
    assert_rows_equal(table.read(), [1, 2])


def test_replace_writes_plain_parquet_without_accumulating_files(
    spark, warehouse, table, frame
):
    path_counts = set()
    for batch in range(3):
        table.replace(frame("n LONG", batch).coalesce(1), marks={"batch": batch})
        path_counts.add(len(list(Path(warehouse.root).rglob("*"))))
    assert len(path_counts) == 1 and warehouse.unused_folders() == []
    assert_rows_equal(spark.read.parquet(table.path), [2])


@pytest.mark.parametrize("rename", [0, 1, 3, 5])
@pytest.mark.parametrize(
    ("error", "outcome"), [(OSError("disk full"), 1), (SimulatedCrash(), 2)]
)
def test_multi_table_commit_rolls_back_on_error_and_rolls_forward_after_crash(
    table, frame, rename, error, outcome
):
    def write_tables(value: int) -> None:
        with table.together() as staged_table:
            staged_table.replace(frame("n LONG", value), marks={"value": value})
            staged_table.sibling("days").replace_partitions(
                frame("n LONG, day DATE", (value, MONDAY)),
                partition_by_column("day"),
                [str(MONDAY)],
            )

    write_tables(1)
    # A crashed process cannot clean up its staging directories.
    with pytest.MonkeyPatch.context() as patch, failing_rename(
        rename, error
    ), pytest.raises(type(error)):
        if isinstance(error, SimulatedCrash):
            patch.setattr(
                table_module,
                "temporary_folder",
                lambda _, parent, name: nullcontext(f"{parent}/{name}"),
            )
        write_tables(2)
    assert table.mark("value") == outcome
    assert_rows_equal(
        table.read().union(table.sibling("days").read().select("n")), [outcome, outcome]
    )


def test_append_requires_matching_schema(table, frame):
    table.append(frame("k LONG, v STRING", (1, "a")))
    table.append(frame("v STRING, k LONG", ("b", 2)))
    for mismatched_df in (frame("k LONG", 3), frame("k INT, v STRING", (3, "c"))):
        with pytest.raises(ValueError, match="has the columns"):
            table.append(mismatched_df)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_append_preserves_existing_files_and_metadata(table, frame):
    table.append(frame("n LONG", 1), marks={"a": 1, "b": 1})
    original_files = set(table.read().inputFiles())
    table.append(frame("n LONG", 1), marks={"b": 2})
    assert original_files < set(table.read().inputFiles())
    assert table.marks() == {"a": 1, "b": 2}
    assert_rows_equal(table.read(), [1, 1])


def test_compaction_preserves_rows_and_metadata(table, frame):
    for batch in range(3):
        table.append(
            frame("day DATE, n LONG", (MONDAY, batch)),
            partition_by_column("day"),
            {"batch": batch},
        )
    table.compact()
    assert len(table.read().inputFiles()) == 1 and table.mark("batch") == 2
    assert_rows_equal(table.read(), [(MONDAY, batch) for batch in range(3)])


def test_partition_is_replaced_or_cleared_without_affecting_others(table, frame):
    ddl = "day DATE, n LONG"
    layout = partition_by_column("day")
    table.replace(frame(ddl, (MONDAY, 1), (TUESDAY, 2), (None, 3)), layout)
    other_partition_files = {
        path for path in table.read().inputFiles() if str(TUESDAY) not in path
    }
    table.replace_partitions(frame(ddl, (TUESDAY, 20)), layout, [str(TUESDAY)])
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 20), (None, 3)])
    table.replace_partitions(frame(ddl), layout, [str(TUESDAY)])
    assert_rows_equal(table.read(), [(MONDAY, 1), (None, 3)])
    assert other_partition_files <= set(table.read().inputFiles())
    table.replace_partitions(frame(ddl), layout, [str(MONDAY), None])
    assert table.read().columns == ["day", "n"] and table.read().isEmpty()


def test_partition_values_preserve_special_characters(table, frame):
    layout = partition_by_column("name")
    values = ["a/b=c", "50% off", "007"]
    table.replace(
        frame("name STRING, n LONG", *[(value, 1) for value in values]), layout
    )
    for value in values:
        table.replace_partitions(
            frame("name STRING, n LONG", (value, 2)), layout, [value]
        )
    assert_rows_equal(table.read(), [(value, 2) for value in values])


def test_replace_partitions_rejects_mismatched_layout(table, frame):
    table.replace(frame("day DATE, n LONG", (MONDAY, 1)))
    with pytest.raises(ValueError, match="divided by"):
        table.replace_partitions(
            frame("day DATE, n LONG"), partition_by_column("day"), [str(MONDAY)]
        )


def test_rewrite_with_new_layout_repartitions_entire_table(table, frame):
    layout = partition_by_id_range("n", width=10)
    table.replace(frame("n LONG", 1, 15, -25, None))
    table.rewrite(lambda df: df, layout, {"0"}, confined=True)
    assert table.partitions(layout) == {"0", "1", "1022", None}
    assert_rows_equal(table.read(), [1, 15, -25, None])


def test_time_buckets_match_between_spark_and_python(frame):
    buckets = TimeRangeBuckets("t")
    timestamps = [-(2**63), -1, 0, 1711823520000, 2**63 - 1]
    bucketed_df = frame("t LONG", *timestamps, None).select(
        "t", expr(buckets.layout.expression)
    )
    assert_rows_equal(
        bucketed_df, [*[(ts, buckets.band_of(ts)) for ts in timestamps], (None, None)]
    )


@pytest.mark.parametrize("tasks", [1, 40])
def test_layout_is_applied_regardless_of_input_partition_count(spark, table, tasks):
    layout = partition_by_id_range("id", width=1, count=5)
    table.replace(spark.range(400, numPartitions=tasks), layout)
    assert table.partitions(layout) == set("01234")
    assert len(table.read().inputFiles()) <= 20 and table.read().count() == 400


def test_data_from_previous_process_is_archived_not_deleted(
    spark, warehouse, table, frame, monkeypatch
):
    ddl = "day DATE, n LONG"
    layout = partition_by_column("day")
    table.replace(frame(ddl, (MONDAY, 1), (TUESDAY, 2)), layout)
    monkeypatch.setattr(table_module, "_THIS_PROCESS", "a later one")
    for value in (3, 4):
        table.replace_partitions(frame(ddl, (TUESDAY, value)), layout, [str(TUESDAY)])
    for value in (5, 6):
        table.replace(frame(ddl, (MONDAY, value)), layout)
    archived_df = spark.read.parquet(
        *warehouse.unused_folders(), recursiveFileLookup=True
    )
    assert_rows_equal(archived_df, [1, 2, 4])
    assert_rows_equal(table.read(), [(MONDAY, 6)])


def test_published_tables_can_be_queried_with_sql(spark, warehouse, frame):
    warehouse.table("published").replace(frame("n LONG", 1))
    with warehouse.table("only_staged").together() as staged_table:
        staged_table.replace(frame("n LONG", 2))
        warehouse.register_views()
        assert warehouse.table_names() == ["published"]
    assert_rows_equal(spark.table("published"), [1])


def test_rewrite_does_not_sort_existing_rows(spark, table):
    layout = partition_by_id_range("id", width=100)
    original_conf = spark.conf.getAll
    table.replace(spark.range(400), layout)
    table.rewrite(
        lambda df: df.filter("id % 2 = 0"), layout, set("0123"), confined=True
    )
    assert (
        "Sort" not in get_last_write_plan(spark) and spark.conf.getAll == original_conf
    )
    assert_rows_equal(table.read(), range(0, 400, 2))


def test_repeated_upserts_do_not_accumulate_small_files(spark, table):
    rule = Upsert(("id",), layout=partition_by_id_range("id", width=10_000))
    base_df = spark.range(10, 10_000).selectExpr("id", "sha2(string(id), 512) AS v")
    delta_df = spark.range(40 * 5).selectExpr(
        "id DIV 5 * 10000 + id % 5 AS id",
        "left(sha2(string(id), 512), pmod(hash(id), 128)) AS v",
    )
    table.replace(base_df, rule.layout)
    for batch in range(5):
        rule.write(table, Delta(delta_df.filter(f"id % 10000 = {batch}")))
    assert len(table.read().inputFiles()) == 1 + 2 * 40
    assert_rows_equal(table.read(), base_df.union(delta_df))
