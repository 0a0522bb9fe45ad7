"""Tests for loading deliveries into tables. The documents are synthetic, and some are deliberately malformed."""

import json
from dataclasses import replace
from datetime import date

import pytest

from nightloom.catalogue.documents import (
    ATTRIBUTIONS,
    MERCHANTS,
    MESSAGE_STATUSES,
    MESSAGES,
    PAYMENTS,
)
from nightloom.catalogue.exports import DEALS, PAGE_LAYOUTS
from nightloom.catalogue.reports import AD_REPORT_FIELDS, AD_REPORTS, UNINSTALLS
from nightloom.clock import run_start_epoch
from nightloom.operators.changes import ChangeFilter
from nightloom.operators.quality import LoadRefused
from nightloom.plans.feed import Feed
from nightloom.plans.load import get_last_load_epoch, load, stage
from nightloom.plans.refresh import load_backlog, load_daily, load_night, refresh_table
from nightloom.plans.rules import Delta, ReplaceTail, Upsert
from nightloom.sinks.layouts import partition_by_id_range
from nightloom.sources.inputs import Inputs
from nightloom.sources.relational import RelationalSource, VersionLog
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
DAY_MS = 86_400_000


@pytest.fixture
def dumps(spark, frame):
    def build(feed: Feed, docs_by_date: dict) -> Inputs:
        lines = [
            (day, doc if isinstance(doc, str) else json.dumps(doc))
            for day in docs_by_date
            for doc in docs_by_date[day]
        ]
        rows = [(line_id, feed.name, *line) for line_id, line in enumerate(lines)]
        return Inputs(
            spark,
            tables={
                "document_dumps": frame(
                    "line_id LONG, feed STRING, extract_date DATE, doc STRING", *rows
                )
            },
        )

    return build


@pytest.fixture
def files(spark, frame):
    def build(feed: Feed, *landed_files: tuple) -> Inputs:
        ddl = "feed STRING, fetched_on DATE, file_name STRING, content BINARY"
        return Inputs(
            spark,
            tables={
                "landed_files": frame(
                    ddl, *[(feed.name, *file) for file in landed_files]
                )
            },
        )

    return build


def get_statuses(deliveries) -> list[str]:
    return [delivery.status for delivery in deliveries]


def test_quarantines_bad_lines_and_rejects_dump_over_error_budget(dumps, warehouse):
    feed = replace(MERCHANTS, budget=1)
    inputs = dumps(
        feed,
        {
            FIRST: [{"merchantId": 1, "catInfo": [{"key": "k"}]}, "cut"],
            SECOND: [{}, "{", {"isActive": 1}],
        },
    )
    attempts = [
        (lambda: load_backlog(feed, inputs, warehouse), ["loaded", "refused"]),
        (
            lambda: load(feed, feed.source.fetch(inputs), warehouse),
            ["already-loaded", "refused"],
        ),
        (lambda: load_backlog(feed, inputs, warehouse), ["already-loaded", "refused"]),
    ]
    for run_load, expected in attempts:
        assert get_statuses(run_load()) == expected
        assert_rows_equal(
            feed.table(warehouse).read().select("merchantId", "catInfo.key"),
            [(1, ["k"])],
        )
        assert_rows_equal(
            warehouse.quarantine(feed.name)
            .read()
            .select("line_id", "reason", "bad_fields", "raw"),
            [
                (1, "not_json", None, "cut"),
                (3, "not_json", None, "{"),
                (4, "misfit", "isActive", '{"isActive": 1}'),
            ],
        )


def test_rejected_dump_does_not_advance_cursor(dumps, warehouse):
    feed = replace(MESSAGE_STATUSES, budget=0)
    cursor = (run_start_epoch(FIRST) - 10) * 1000
    initial_docs = [
        {"messageId": 1, "createdAt": cursor - 1},
        {"messageId": 2, "createdAt": cursor},
    ]
    load_backlog(feed, dumps(feed, {FIRST: initial_docs, SECOND: ["cut"]}), warehouse)
    assert get_last_load_epoch(feed, warehouse) == run_start_epoch(FIRST)
    load_backlog(feed, dumps(feed, {THIRD: [{"messageId": 3}]}), warehouse)
    assert_rows_equal(feed.table(warehouse).read().select("messageId"), [1, 3])


def test_extract_without_new_records_is_rejected(dumps, warehouse):
    old_event = {
        "createdAt": 5,
        "payload": json.dumps({"event_time": "2024-01-01 00:00:00"}),
    }
    (delivery,) = load_backlog(
        ATTRIBUTIONS, dumps(ATTRIBUTIONS, {FIRST: [old_event]}), warehouse
    )
    assert (delivery.status, delivery.refusal) == ("refused", "the extract is empty")
    assert warehouse.table_names() == []


def test_routes_have_separate_schemas_and_are_truncated_without_documents(
    dumps, warehouse
):
    inputs = dumps(
        PAYMENTS,
        {
            FIRST: [{"paymentMode": mode} for mode in "123"],
            SECOND: [{"paymentMode": 2}, {"paymentMode": 10}],
        },
    )
    load_backlog(PAYMENTS, inputs, warehouse)
    route_dfs = [table.read() for table in PAYMENTS.tables(warehouse)]
    assert [df.count() for df in route_dfs] == [0, 1, 0]
    assert [df.schema["gatewayResponse"].dataType.names[0] for df in route_dfs] == [
        "txnid",
        "ORDERID",
        "orderid",
    ]


def test_failure_in_one_route_leaves_all_route_tables_unchanged(dumps, warehouse):
    inputs = dumps(
        PAYMENTS,
        {day: [{"paymentMode": mode} for mode in "123"] for day in (FIRST, SECOND)},
    )
    load_night(PAYMENTS, inputs, warehouse, FIRST)
    with stopping("payment_2", OSError("disk full")), pytest.raises(OSError):
        load_night(PAYMENTS, inputs, warehouse, SECOND)
    assert [
        table.read().first().extract_date for table in PAYMENTS.tables(warehouse)
    ] == [FIRST] * 3


@pytest.mark.parametrize(
    "feed", [MESSAGES, MESSAGE_STATUSES], ids=lambda feed: feed.name
)
def test_loads_late_shard_without_duplicating_rows_with_null_id_or_timestamp(
    dumps, warehouse, feed
):
    initial_docs = [{"_id": 1, "createdAt": 5}]
    on_time_docs = [{"createdAt": 7}, {"_id": 2}]
    load_backlog(
        feed, dumps(feed, {FIRST: initial_docs, SECOND: on_time_docs}), warehouse
    )
    complete_inputs = dumps(
        feed, {FIRST: initial_docs, SECOND: [*on_time_docs, {"_id": 2, "createdAt": 9}]}
    )
    assert get_statuses(load_backlog(feed, complete_inputs, warehouse)) == ["loaded"]
    assert get_statuses(load_night(feed, complete_inputs, warehouse, FIRST)) == [
        "already-loaded"
    ]
    assert_rows_equal(feed.table(warehouse).read().select("line_id"), [0, 1, 2, 3])


def test_rerun_after_late_file_overwrites_date_partition(files, warehouse):
    shards = [
        (THIRD, f"uninstalls_20240301_{shard}.csv", f"h\n{shard}\n".encode())
        for shard in range(2)
    ]
    for landed_files in (shards[:1], shards):
        assert get_statuses(
            load_daily(UNINSTALLS, files(UNINSTALLS, *landed_files), warehouse, [THIRD])
        ) == ["loaded"]
    assert_rows_equal(UNINSTALLS.table(warehouse).read().select("deviceid"), ["0", "1"])


def test_load_daily_loads_only_lagged_date(files, warehouse):
    inputs = files(
        UNINSTALLS,
        (THIRD, "uninstalls_20240301_0.csv", b"h\nearly\n"),
        (THIRD, "uninstalls_20240302_0.csv", b"h\nlate\n"),
    )
    load_daily(UNINSTALLS, inputs, warehouse, [THIRD])
    assert_rows_equal(
        UNINSTALLS.table(warehouse).read().select("load_date", "deviceid"),
        [(FIRST, "early")],
    )


def test_empty_report_clears_date_partition_and_stale_report_does_not_restore_it(
    files, warehouse
):
    initial_inputs = files(
        UNINSTALLS,
        (FIRST, "uninstalls_20240228_0.csv", b"h\na\n"),
        (FIRST, "uninstalls_20240227_0.csv", b"h\nb\n"),
    )
    for inputs in (
        initial_inputs,
        files(UNINSTALLS, (SECOND, "uninstalls_20240228_0.csv", b"h\n")),
        initial_inputs,
    ):
        load_backlog(UNINSTALLS, inputs, warehouse)
    assert_rows_equal(UNINSTALLS.table(warehouse).read().select("deviceid"), ["b"])


def test_each_report_has_separate_table_and_load_status(files, warehouse):
    inputs = files(
        AD_REPORTS,
        (SECOND, "account_20240301_0.csv", b"Brand,4\n"),
        (SECOND, "ad_20240301_0.csv", b"\xff"),
    )
    assert get_statuses(load_backlog(AD_REPORTS, inputs, warehouse)) == [
        "loaded",
        "refused",
    ]
    assert warehouse.table_names() == ["ad_report_account"]
    assert warehouse.table("ad_report_account").read().columns[3:] == list(
        AD_REPORT_FIELDS["account"]
    )
    assert_rows_equal(
        warehouse.quarantine("ad_report").read().select("file_name", "reason"),
        [("ad_20240301_0.csv", "unreadable")],
    )


def test_snapshot_load_is_idempotent(spark, frame, warehouse):
    ddl = "dealid LONG, extract_date DATE, ispublished BOOLEAN, isdeleted BOOLEAN, offers ARRAY<STRUCT<offerid: LONG>>"
    deals_df = frame(
        ddl, (1, FIRST, True, False, [{"offerid": 5}]), (2, SECOND, True, False, [])
    )
    load_backlog(
        DEALS,
        Inputs(spark, tables={"deal_dumps": deals_df.filter("dealid = 1")}),
        warehouse,
    )
    inputs = Inputs(spark, tables={"deal_dumps": deals_df})
    with stopping(DEALS.name, OSError("disk full")), pytest.raises(OSError):
        load_backlog(DEALS, inputs, warehouse)
    for _ in range(2):
        load_backlog(DEALS, inputs, warehouse)
        history_df, current_df = (table.read() for table in DEALS.tables(warehouse))
        assert_rows_equal(
            history_df.select("snapshot_date", "dealid", "offerid"), [(FIRST, 1, 5)]
        )
        assert_rows_equal(current_df.select("dealid", "offers"), [(2, [])])


def test_layout_sections_are_staged_in_page_order(spark, frame, tmp_path):
    ddl = "layoutid LONG, extract_date DATE, version LONG, sectiondefinitions ARRAY<STRUCT<sortorder: LONG>>"
    sections = [{"sortorder": sort_order} for sort_order in (3, 1, 2)]
    layouts_df = frame(
        ddl,
        *[
            (layout_id, FIRST, version, sections)
            for layout_id in (2, 1)
            for version in (9, 8)
        ],
    )
    staged = stage(PAGE_LAYOUTS, layouts_df, str(tmp_path))
    written_rows = [
        tuple(row)[:3]
        for path in sorted(staged.rows.inputFiles())
        for row in spark.read.parquet(path).collect()
    ]
    assert len(written_rows) == 12 and written_rows == sorted(written_rows)


def test_upsert_rewrites_only_affected_id_range_partitions(table, frame):
    rule = Upsert(("k",), layout=partition_by_id_range("k", width=10))
    rule.write(
        table,
        Delta(frame("k LONG, v STRING", (1, "a"), (11, "b"), (12, "c"), (None, "d"))),
    )
    for delta_rows, affected in (
        ([(11, "x")], ["_band=1/"]),
        ([(25, "y"), (None, "z")], ["_band=__"]),
    ):
        unaffected_files = {
            path
            for path in table.read().inputFiles()
            if not any(partition in path for partition in affected)
        }
        rule.write(table, Delta(frame("k LONG, v STRING", *delta_rows)))
        assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    assert_rows_equal(
        table.read(),
        [(1, "a"), (11, "x"), (12, "c"), (25, "y"), (None, "d"), (None, "z")],
    )


def test_replace_tail_is_idempotent_and_does_not_rewrite_earlier_partitions(
    table, frame
):
    rule = ReplaceTail("t")
    now = run_start_epoch(THIRD) * 1000
    rule.write(
        table,
        Delta(
            frame("t LONG", now - 30 * DAY_MS, now - 1, now, now + 30 * DAY_MS, None)
        ),
    )
    oldest_file = min(table.read().inputFiles())
    for _ in range(2):
        rule.write(table, Delta(frame("t LONG", now, now, None)))
        assert_rows_equal(table.read(), [now - 30 * DAY_MS, now - 1, now, now, None])
        assert oldest_file in table.read().inputFiles()


@pytest.mark.parametrize("as_csv", [True, False])
def test_rejected_relational_extract_leaves_table_and_cursor_unchanged(
    spark, frame, warehouse, as_csv
):
    source = RelationalSource(
        VersionLog("log", "id"), "k BIGINT NOT NULL", ChangeFilter(("at",), "s"), as_csv
    )
    feed = Feed("rows", source, Upsert(("k",)))

    def refresh(run_date: date, *rows: tuple) -> None:
        versions = [(row_id, run_date, *row) for row_id, row in enumerate(rows)]
        log_df = frame("id LONG, extract_date DATE, k STRING, at LONG", *versions)
        refresh_table(feed, Inputs(spark, tables={"log": log_df}), warehouse, run_date)

    initial_row = ("1", run_start_epoch(FIRST) - 60)
    new_row = ("2", run_start_epoch(FIRST) + 60)
    refresh(FIRST, initial_row)
    with pytest.raises(LoadRefused, match="2 bad records"):
        refresh(SECOND, initial_row, new_row, (None, new_row[1]), ("three", new_row[1]))
    assert_rows_equal(feed.table(warehouse).read().select("k"), [1])
    refresh(THIRD, initial_row, new_row)
    assert_rows_equal(feed.table(warehouse).read().select("k"), [1, 2])


def test_upsert_across_all_partitions_adds_one_file_per_partition(spark, table):
    rule = Upsert(("id",), layout=partition_by_id_range("id", width=1, count=20))
    table.replace(
        spark.range(400, numPartitions=1).selectExpr("id", "'old' AS v"), rule.layout
    )
    rule.write(
        table,
        Delta(spark.range(200, 600, numPartitions=5).selectExpr("id", "'new' AS v")),
    )
    assert len(table.read().inputFiles()) == 2 * 20
    assert_rows_equal(
        table.read(), [(key, "old" if key < 200 else "new") for key in range(600)]
    )
