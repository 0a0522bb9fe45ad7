"""Test the multi-step order queries against plain Python reference implementations."""

import math

from nightloom.catalogue import FEEDS
from nightloom.queries import nightly, replicas, streams
from tests.support.compare import assert_matches_model, input_rows, run_query_on_folders
from tests.support.load_model import greatest, group_by, upsert

KEYS = {
    "order_headers": "orderid",
    "order_lines": "orderlineid",
    "order_boms": "orderbomid",
}
TIMESTAMP_COLUMNS = ("createdat", "updatedat")


def get_extract_dates(folder, *tables):
    return sorted(
        {row["extract_date"] for table in tables for row in input_rows(folder, table)}
    )


def get_snapshot(folder, table, as_of=None):
    versions = [
        row
        for row in input_rows(folder, table)
        if as_of is None or row["extract_date"] <= as_of
    ]
    latest_dates = {
        row[KEYS[table]]: row["extract_date"]
        for row in sorted(versions, key=lambda row: row["extract_date"])
    }
    return [
        row for row in versions if row["extract_date"] == latest_dates[row[KEYS[table]]]
    ]


def compute_watermarks(rows):
    return [greatest(row[column] for row in rows) for column in TIMESTAMP_COLUMNS]


def filter_after_watermarks(rows, marks, margin=0):
    if None in marks:
        return rows
    return [
        row
        for row in rows
        if any(
            row[col] is not None and row[col] > watermark - margin
            for col, watermark in zip(TIMESTAMP_COLUMNS, marks)
        )
    ]


def cycle_log(folder):
    for table, key in KEYS.items():
        replica = []
        for extract_date in get_extract_dates(folder, table):
            created_watermark, updated_watermark = compute_watermarks(replica)
            delta = filter_after_watermarks(
                get_snapshot(folder, table, extract_date),
                [created_watermark, updated_watermark],
            )
            replica = upsert(replica, delta, key)
            counts = {"delta_rows": len(delta), "replica_rows": len(replica)}
            yield {
                "data_object": table,
                "cycle_date": extract_date,
                "created_mark": created_watermark,
                "updated_mark": updated_watermark,
                **counts,
            }


def test_replica_catch_up_matches_model(spark, data_folders):
    assert_matches_model(replicas.replica_catch_up, cycle_log, spark, data_folders)


def try_cast_to_long(price):
    return (
        int(price)
        if price is not None and math.isfinite(price) and -(2**63) <= price < 2**63
        else None
    )


def wide_table(folder):
    wide_rows = []
    for extract_date in get_extract_dates(folder, "order_lines", "order_boms"):
        boms_by_product = group_by(
            get_snapshot(folder, "order_boms", extract_date), "productid"
        )
        lines = filter_after_watermarks(
            get_snapshot(folder, "order_lines", extract_date),
            compute_watermarks(wide_rows),
            margin=101,
        )
        joined = [
            bom | line
            for line in lines
            for bom in boms_by_product.get((line["productid"],), [])
        ]
        wide_rows = upsert(wide_rows, joined, "orderlineid")
    return [
        row | {"finalprice": try_cast_to_long(row["finalprice"])} for row in wide_rows
    ]


def test_streaming_wide_table_matches_nightly_batch_refresh(spark, data_folders):
    assert_matches_model(
        streams.stream_wide_order_lines, wide_table, spark, data_folders
    )


def refresh_table(folder, table, cursor_epoch):
    delta = filter_after_watermarks(
        get_snapshot(folder, table), [cursor_epoch * 1000] * 2
    )
    return upsert(
        get_snapshot(folder, table, nightly.STORED_AS_OF[table]), delta, KEYS[table]
    )


def test_validation_flags_only_keys_missed_by_incremental_load(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        nightly.post_load_validation, spark, data_folders
    ):
        assert len(rows) == 18
        for (table,), checks in group_by(rows, "data_object").items():
            source, target = get_snapshot(folder, table), refresh_table(
                folder, table, checks[0]["cursor_epoch"]
            )
            source_dates, target_dates = (
                {row[KEYS[table]]: row["extract_date"] for row in dataset}
                for dataset in (source, target)
            )
            failures = {
                "older_keys_arrived": [
                    key for key in source_dates if key not in target_dates
                ],
                "older_keys_match": [
                    key
                    for key in target_dates
                    if target_dates[key] != source_dates[key]
                ],
            }
            for check in checks:
                failed_keys = failures.get(check["check_name"], [])
                assert (check["failed_keys"], check["first_failed_key"]) == (
                    len(failed_keys),
                    min(failed_keys, default=None),
                )
                assert check["status"] == ("warning" if failed_keys else "passed")
                assert (check["source_rows"], check["table_rows"]) == (
                    len(source),
                    len(target),
                )


def test_nightly_refresh_loads_all_feed_types(spark, data_folders):
    results = run_query_on_folders(
        nightly.nightly_refresh_all_feeds, spark, data_folders
    )
    for folder, _, rows in results:
        manifest_feeds = [
            entry["data_object"] for entry in input_rows(folder, "feed_manifest")
        ]
        assert sorted(row["data_object"] for row in rows) == sorted(manifest_feeds)
        for row in rows:
            if row["data_object"] in KEYS and row["load_status"] == "success":
                assert row["table_rows"] == len(
                    refresh_table(folder, row["data_object"], row["cursor_epoch"])
                )
            if row["data_object"] not in FEEDS:
                assert row["load_status"] != "success" and row["table_rows"] is None

    _, _, sample_rows = results[0]
    not_loaded = {
        row["data_object"]: row["load_status"]
        for row in sample_rows
        if row["load_status"] != "success"
    }
    assert not_loaded == {
        "offer": "skipped",
        "funnel_state": "skipped",
        "uninstalls": "skipped",
        "merchant_edit": "incorrect-config",
        "gift_cards": "failed-skipped",
        "loyalty_points": "failed-skipped",
        "mail_events": "failed",
    }
    assert all(row["table_rows"] for row in sample_rows if row["loaded_deliveries"])
