"""Test the landed-file queries against plain Python reference implementations."""

from functools import partial

import pytest

from nightloom.queries import analytics, merges, reports, reshaping, scans
from nightloom.queries.common import TONIGHT
from tests.support.compare import assert_matches_model, input_rows
from tests.support.file_model import deliveries
from tests.support.load_model import (
    Sparse,
    accepted,
    filter_valid,
    group_by,
    get_last_delivery_records,
    flatten_struct,
    upsert,
    upsert_all,
)

MAIL_TYPES = {
    1: ("Bulk Mail Send Events", "resultcode mimetype email"),
    2: ("Event Based Mail Send Events", "resultcode mimetype email sendtime eid"),
    3: ("Bulk Mail Bounce Events", "resultcode"),
    10: ("Open Events", "ip part"),
    20: ("Click Events", "ip part redirect url"),
    30: (
        "Transaction Events",
        "ip part redirect url clicktime txid amount items_val2 val3 val4",
    ),
    50: ("Unsubscribe Events", ""),
}
STAT_KEY = ("report", "dimension_key", "stat_date")
SHARED_COLUMNS = (
    "resultcode_ip",
    "mimetype_part",
    "email_redirect",
    "sendtime_url",
    "eid_clicktime",
)


def records(folder, feed):
    return [
        record
        for _, delivery_records in deliveries(folder, feed)
        for record in filter_valid(delivery_records)
    ]


def latest_days(folder, feed, budget=0):
    partitions = {
        (day, report): rows
        for (_, day, report), rows in accepted(deliveries(folder, feed), budget)
    }
    return [row for rows in partitions.values() for row in rows]


def upserted(folder, feed, key):
    return upsert_all(accepted(deliveries(folder, feed)), *key)


def upsert_current_delivery(folder, feed, history_key, key, transform=list):
    history = [
        (delivery_key, transform(rows))
        for delivery_key, rows in accepted(deliveries(folder, feed))
        if delivery_key[0] < TONIGHT
    ]
    current_rows = transform(
        row for row in records(folder, feed) if row["fetched_on"] >= TONIGHT
    )
    return upsert(upsert_all(history, *history_key), current_rows, *key)


def with_dimension_key(rows):
    return [
        row | {"dimension_key": row["dimension_name"].strip().lower()} for row in rows
    ]


def store_stats(folder):
    batches = [
        (delivery_key, with_dimension_key(rows))
        for delivery_key, rows in accepted(deliveries(folder, "store_stats"))
    ]
    return upsert_all(batches, *STAT_KEY)


def mail_events(folder):
    columns = {
        column
        for _, applicable_columns in MAIL_TYPES.values()
        for column in applicable_columns.split()
    }
    for row in latest_days(folder, "mail_events"):
        if row["event_type_id"] in MAIL_TYPES:
            label, applicable_columns = MAIL_TYPES[row["event_type_id"]]
            expanded_row = row | {
                name: row[shared_column]
                for shared_column in SHARED_COLUMNS
                for name in shared_column.split("_")
            }
            yield expanded_row | dict.fromkeys(
                columns - set(applicable_columns.split()), "<Not Applicable>"
            ) | {"event_type": label}


def flatten_conversions(items):
    return flatten_struct(
        flatten_struct(flatten_struct(items, "stat", "stat_"), "offer", "offer_"),
        "affiliate",
        "affiliate_",
    )


def flatten_affiliates(entries):
    return [
        Sparse(row, affiliate_id=row["id"])
        for row in flatten_struct(entries, "affiliate")
    ]


def mailing_engagement(folder):
    def lookup_sort_key(row):
        name = row["mailing_name"]
        return (
            -row["load_date"].toordinal(),
            -row["fetched_on"].toordinal(),
            name is None,
            name,
        )

    lookups = group_by(
        [row for row in records(folder, "mail_lookup") if row["issueid"] is not None],
        "issueid",
    )
    distinct_events = {
        tuple(row.values()): row
        for row in input_rows(folder, "mail_log")
        if row["event_type_id"] in MAIL_TYPES
    }
    categories = {
        "send": (1, 2),
        "bounce": (3,),
        "open": (10,),
        "click": (20,),
        "transaction": (30,),
        "unsubscribe": (50,),
    }
    for issue_key, rows in group_by(distinct_events.values(), "issueid").items():
        yield {
            "issueid": issue_key[0],
            "mailing_name": (
                min(lookups[issue_key], key=lookup_sort_key)["mailing_name"]
                if issue_key in lookups
                else None
            ),
            "unique_openers": len(
                {row["uid"] for row in rows if row["event_type_id"] == 10} - {None}
            ),
            **{
                f"{category}_count": sum(
                    row["event_type_id"] in type_ids for row in rows
                )
                for category, type_ids in categories.items()
            },
        }


MODELS = {
    reports.wallets_csv_load: partial(upserted, feed="wallet", key=["subwalletid"]),
    reports.inventory_full_refresh: lambda folder: get_last_delivery_records(
        accepted(deliveries(folder, "inventory"))
    ),
    reports.mail_events_daily_load: mail_events,
    reports.mailing_lookup_daily_load: partial(latest_days, feed="mail_lookup"),
    reports.ad_reports_daily_load: partial(latest_days, feed="ad_report"),
    reports.uninstalls_daily_load: partial(latest_days, feed="uninstalls", budget=50),
    reports.conversions_daily_load: lambda folder: flatten_conversions(
        latest_days(folder, "conversions", 50)
    ),
    reports.affiliates_daily_load: lambda folder: flatten_affiliates(
        latest_days(folder, "affiliates", 50)
    ),
    reports.store_stats_load: store_stats,
    reports.store_reviews_load: partial(
        upserted, feed="store_reviews", key=["submitted"]
    ),
    reports.store_crashes_load: partial(
        upserted, feed="store_crashes", key=["report", "reported"]
    ),
    scans.scan_csv_tolerant: partial(records, feed="uninstalls"),
    scans.scan_account_reports: partial(records, feed="ad_report"),
    scans.scan_csv_utf16: partial(records, feed="store_reviews"),
    scans.scan_zipped_csv: partial(records, feed="mail_events"),
    scans.scan_daily_drop: lambda folder: [
        row for row in records(folder, "mail_lookup") if row["load_date"].day == 29
    ],
    scans.scan_monthly_reports: partial(records, feed="store_crashes"),
    reshaping.flatten_report_envelope: lambda folder: flatten_conversions(
        records(folder, "conversions")
    ),
    reshaping.explode_keyed_envelope: lambda folder: flatten_affiliates(
        records(folder, "affiliates")
    ),
    reshaping.stack_dimension_reports: partial(records, feed="store_stats"),
    merges.replace_groups: lambda folder: upsert_current_delivery(
        folder, "store_reviews", ["submitted"], ["package_name", "submitted"]
    ),
    merges.replace_dimension_days: lambda folder: upsert_current_delivery(
        folder, "store_stats", STAT_KEY, STAT_KEY, with_dimension_key
    ),
    analytics.mailing_engagement: mailing_engagement,
}


@pytest.mark.parametrize("query", MODELS, ids=lambda query: query.__name__)
def test_query_matches_model(query, spark, data_folders):
    assert_matches_model(query, MODELS[query], spark, data_folders)
