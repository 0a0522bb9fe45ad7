"""Test the JSON Lines queries against brute-force reference models in plain Python."""

import json
from datetime import timedelta
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest

from nightloom.catalogue import FEEDS
from nightloom.clock import run_start_epoch
from nightloom.functions.json_text import unwrap_longs
from nightloom.plans.nightly import default_manifest, run_nightly
from nightloom.queries import (
    analytics,
    documents,
    exports,
    merges,
    nightly,
    reporting,
    reshaping,
    scans,
    streams,
)
from nightloom.queries.common import LAST_NIGHT, TONIGHT
from nightloom.sources.inputs import Inputs
from tests.support import json_model
from tests.support.compare import (
    assert_matches_model,
    assert_rows_equal,
    input_rows,
    run_query_on_folders,
)
from tests.support.file_model import deliveries
from tests.support.load_model import (
    LOCAL_TIMEZONE,
    Sparse,
    accepted,
    cursor_ms,
    explode,
    filter_valid,
    greatest,
    group_by,
    get_last_delivery_records,
    flatten_struct,
    upsert_all,
)

ERROR_BUDGETS = {"merchant": 5000, "message": 100, "message_status": 10}
MODELS = {}


def register_model(*queries):
    def register(model):
        MODELS.update(dict.fromkeys(queries, model))
        return model

    return register


@cache
def all_lines(folder: Path) -> list[dict]:
    return [
        line | json_model.validate_line(line["feed"], line["doc"])
        for line in input_rows(folder, "document_dumps")
    ]


def read_feed_lines(folder: Path, feed: str) -> list[dict]:
    return [line for line in all_lines(folder) if line["feed"] == feed]


def dumps(folder: Path, feed: str) -> list[tuple]:
    nightly_lines = sorted(
        (extract_date, lines)
        for (extract_date,), lines in group_by(
            read_feed_lines(folder, feed), "extract_date"
        ).items()
    )
    return list(accepted(nightly_lines, ERROR_BUDGETS.get(feed, 0)))


def upsert_current_dump(folder: Path, feed: str, *key: str, **options) -> list[dict]:
    current_rows = [
        row
        for row in filter_valid(read_feed_lines(folder, feed))
        if row["extract_date"] >= TONIGHT
    ]
    return upsert_all(
        [
            *[dump for dump in dumps(folder, feed) if dump[0] < TONIGHT],
            (TONIGHT, current_rows),
        ],
        *key,
        **options,
    )


@register_model(documents.merchant_full_refresh)
def merchants(folder):
    categories = explode(
        flatten_struct(
            get_last_delivery_records(dumps(folder, "merchant")), "redemptionaddress"
        ),
        "catinfo",
        key="category_key",
    )
    fields = explode(categories, "fields", key="field_key")
    return [
        Sparse(field, field_value=value)
        for field in fields
        for value in field["values"] or [None]
    ]


@register_model(documents.customer_profiles_load)
def customers(folder):
    target_rows = upsert_all(dumps(folder, "customer"), "customerid")
    for row in explode(
        flatten_struct(target_rows, "dob", "dob_"), "addresses", "address_pos"
    ):
        devices = [device for device in row["deviceids"] or [] if device is not None]
        yield Sparse(row, device_ids="|".join(devices) if devices else None)


@register_model(scans.scan_documents)
def customer_lines(folder):
    return filter_valid(read_feed_lines(folder, "customer"))


@register_model(documents.categories_load)
def categories(folder):
    return [
        row | {"category_id": row["_id"]}
        for row in upsert_all(dumps(folder, "category"), "_id")
    ]


@register_model(documents.offers_load)
def offers(folder):
    def is_modified_since_cutoff(offer):
        history_timestamps = [
            timestamp
            for update in offer["updatehistory"] or []
            for timestamp in (update or {}).values()
        ]
        return (
            greatest([offer["createdtime"], offer["updatetime"], *history_timestamps])
            or 0
        ) >= 1420050600

    target_rows = upsert_all(
        [
            (extract_date, list(filter(is_modified_since_cutoff, rows)))
            for extract_date, rows in dumps(folder, "offer")
        ],
        "_id",
    )
    return [
        row | {"offer_id": row["_id"], "history_count": len(row["updatehistory"] or [])}
        for row in target_rows
    ]


@register_model(documents.messages_load)
def messages(folder):
    target_rows = upsert_all(dumps(folder, "message"), "_id")
    return [
        Sparse(row, message_id=row["_id"])
        for row in flatten_struct(target_rows, "smswrapper", "sms_")
    ]


@register_model(documents.message_status_load)
def message_statuses(folder):
    target_rows, previous_date = [], None
    for extract_date, rows in dumps(folder, "message_status"):
        target_rows = [
            row
            for row in target_rows
            if row["createdat"] is not None
            and row["createdat"] < cursor_ms(previous_date)
        ] + rows
        previous_date = extract_date
    return target_rows


@register_model(scans.conform_to_schema)
def message_status_lines(folder):
    return read_feed_lines(folder, "message_status")


@register_model(documents.funnel_states_load)
def funnel_states(folder):
    return explode(
        upsert_all(dumps(folder, "funnel_state"), "cid", null_as=0),
        "txactedupon",
        "tx_pos",
    )


@register_model(merges.upsert_nullable_key)
def funnel_states_tonight(folder):
    return upsert_current_dump(folder, "funnel_state", "cid", null_as=0)


@register_model(documents.merchant_edits_load)
def merchant_edits(folder):
    return explode(
        upsert_all(dumps(folder, "merchant_edit"), "merchantid", "raisedon"),
        "changerequest",
        "change_pos",
    )


@register_model(merges.upsert_composite_key)
def merchant_edits_tonight(folder):
    return upsert_current_dump(folder, "merchant_edit", "merchantid", "raisedon")


def compact_visits(visits, key=("cid", "cityid", "cityname", "enteredat")):
    return [
        rows[0] | {"lastchecked": greatest(row["lastchecked"] for row in rows)}
        for rows in group_by(visits, *key).values()
    ]


@register_model(documents.city_visits_load)
def city_visits(folder):
    return compact_visits(
        [row for _, rows in dumps(folder, "city_visit") for row in rows]
    )


@register_model(streams.stream_city_visit_compaction, merges.append_and_compact)
def streamed_city_visits(folder):
    return compact_visits(filter_valid(read_feed_lines(folder, "city_visit")))


def flatten_event_envelopes(envelopes):
    for row in flatten_struct(envelopes, "payload"):
        time_columns = ("event_time", "download_time", "install_time", "click_time")
        epochs = {
            f"{column}_epoch": (
                int(row[column].replace(tzinfo=LOCAL_TIMEZONE).timestamp()) * 1000
                if row[column]
                else 0
            )
            for column in time_columns
        }
        yield row | epochs | {"createdat": row["createdat"] or 0}


@register_model(
    documents.attribution_payload_expand,
    reshaping.stringify_ids,
    reshaping.parse_embedded_payload,
    reshaping.local_time_to_epoch,
)
def attribution_events(folder):
    return flatten_event_envelopes(filter_valid(read_feed_lines(folder, "attribution")))


@register_model(documents.attribution_events_load)
def attribution_log(folder):
    target_rows, cursor = [], 1420050590000
    for extract_date, envelopes in dumps(folder, "attribution"):
        if delta := [
            event
            for event in flatten_event_envelopes(envelopes)
            if event["createdat"] >= cursor
        ]:
            min_created_at = min(event["createdat"] for event in delta)
            target_rows, cursor = [
                event for event in target_rows if event["createdat"] < min_created_at
            ] + delta, cursor_ms(extract_date)
    return target_rows


def filter_routed_payments(payments):
    return [
        payment for payment in payments if payment["paymentmode"] in ("1", "2", "3")
    ]


@register_model(documents.payment_responses_split)
def gateway_tables(folder):
    return [
        flatten_struct([row], "gatewayresponse", f"m{row['paymentmode']}_")[0]
        for row in filter_routed_payments(
            get_last_delivery_records(dumps(folder, "payment"))
        )
    ]


@register_model(reshaping.split_by_discriminator)
def gateway_outcomes(folder):
    for row in flatten_struct(
        filter_routed_payments(filter_valid(read_feed_lines(folder, "payment"))),
        "gatewayresponse",
    ):
        fields_by_mode = {
            "1": ("txnid", "error"),
            "2": ("orderid", "respcode"),
            "3": ("orderid", "statuscode"),
        }
        order_ref, code = (
            None if row[field] is None else str(row[field])
            for field in fields_by_mode[row["paymentmode"]]
        )
        yield Sparse(
            row, route=row["paymentmode"], order_ref=order_ref, response_code=code
        )


@register_model(reshaping.empty_to_null)
def second_gateway(folder):
    return [row for row in gateway_outcomes(folder) if row["route"] == "2"]


@register_model(streams.stream_payment_routing)
def streamed_payments(folder):
    quarantined_rows = [
        Sparse(line_id=line["line_id"], route="quarantine")
        for line in read_feed_lines(folder, "payment")
        if line["reason"]
    ]
    return [*gateway_outcomes(folder), *quarantined_rows]


@register_model(documents.bad_record_budget)
def dump_verdicts(folder):
    for (feed, extract_date), lines in group_by(
        all_lines(folder), "feed", "extract_date"
    ).items():
        bad_count = len(lines) - len(filter_valid(lines))
        budget = ERROR_BUDGETS.get(feed, 0)
        counts = {
            "total_lines": len(lines),
            "bad_lines": bad_count,
            "loaded_lines": len(lines) - bad_count if bad_count <= budget else 0,
        }
        yield {
            "feed": feed,
            "extract_date": extract_date,
            "budget": budget,
            "accepted": bad_count <= budget,
            **counts,
        }


@register_model(documents.quarantine_bad_documents)
def bad_lines(folder):
    return [line for line in all_lines(folder) if line["reason"]]


@register_model(documents.schema_drift_report)
def undeclared_fields(folder):
    fields = [
        {
            "feed": line["feed"],
            "field_name": name,
            "value": value,
            "night": line["extract_date"],
        }
        for line in all_lines(folder)
        for name, value in (json_model.parse(line["doc"]) or {}).items()
        if not {name, f"{name}!"} & json_model.SCHEMAS.get(line["feed"], {}).keys()
    ]
    for rows in group_by(fields, "feed", "field_name").values():
        extract_dates = [row["night"] for row in rows]
        non_null_count = sum(row["value"] is not None for row in rows)
        yield rows[0] | {
            "line_count": len(rows),
            "non_null_count": non_null_count,
            "first_seen": min(extract_dates),
            "last_seen": max(extract_dates),
        }


@register_model(nightly.nightly_document_run)
def task_statuses(folder):
    accepted_by_dump = {
        (row["feed"], row["extract_date"]): row["accepted"]
        for row in dump_verdicts(folder)
    }
    entries = [
        entry
        for entry in input_rows(folder, "feed_manifest")
        if read_feed_lines(folder, entry["data_object"])
    ]
    cursor = 1420050590000
    for job_id, run_date in enumerate(
        sorted({extract_date for _, extract_date in accepted_by_dump}), start=1
    ):
        for entry in entries:
            is_accepted = accepted_by_dump.get((entry["data_object"], run_date))
            stage_statuses = []
            if is_attribution := entry["data_object"] == "attribution":
                current_lines = [
                    line
                    for line in filter_valid(read_feed_lines(folder, "attribution"))
                    if line["extract_date"] == run_date
                ]
                is_accepted = (
                    is_accepted
                    if any((line["createdat"] or 0) >= cursor for line in current_lines)
                    else None
                )
            for stage, would_succeed in {
                "extract": is_accepted is not None,
                "transform": True,
                "load": bool(is_accepted),
            }.items():
                rules = [
                    ("incorrect-config", entry["run_flag"] not in ("RUN", "SKIP")),
                    ("skipped", entry["run_flag"] == "SKIP"),
                    ("incorrect-config", entry[f"{stage}_flag"] not in ("RUN", "SKIP")),
                    ("failed-skipped", "failed" in stage_statuses),
                    ("skipped", entry[f"{stage}_flag"] == "SKIP"),
                    ("success" if would_succeed else "failed", True),
                ]
                stage_statuses.append(
                    next(status for status, applies in rules if applies)
                )
                yield entry | {
                    "job_id": job_id,
                    "run_date": run_date,
                    "etl_task": stage,
                    "task_status": stage_statuses[-1],
                }
            cursor = (
                cursor_ms(run_date)
                if is_attribution and stage_statuses[-1] == "success"
                else cursor
            )


@register_model(exports.app_events_daily_load)
def app_events(folder):
    lines = [
        line | json_model.validate_event(line["doc"])
        for line in input_rows(folder, "app_event_lines")
    ]
    rows_by_date = {
        drop_date: rows
        for (_, drop_date), rows in accepted(
            sorted(group_by(lines, "fetched_on", "drop_date").items()), 50
        )
    }
    return [
        Sparse(row, event_time=row["time"])
        for rows in rows_by_date.values()
        for row in flatten_struct(rows, "properties")
    ]


def event_properties(folder):
    for line in input_rows(folder, "app_event_lines"):
        properties = json_model.parse_properties(line["doc"])
        deduplicated_names = json_model.deduplicate_property_names(properties).values()
        for name, value in properties.items():
            yield line | {
                "raw_name": name,
                "clean_name": json_model.clean_name(name),
                "kept": name in deduplicated_names,
                "value": value,
            }


@register_model(exports.event_property_inventory)
def property_inventory(folder):
    groups = group_by(event_properties(folder), "raw_name").values()
    return [
        rows[0]
        | {"line_count": len(rows), "kept_count": sum(row["kept"] for row in rows)}
        for rows in groups
    ]


@register_model(reshaping.resolve_key_collisions)
def dropped_properties(folder):
    return [row for row in event_properties(folder) if not row["kept"]]


@register_model(reporting.app_user_sessions)
def sessions(folder):
    valid_events = [
        event
        for event in app_events(folder)
        if None not in (event["distinct_id"], event["event_time"])
    ]
    for (user_id,), events in group_by(valid_events, "distinct_id").items():
        user_sessions = []
        for event in sorted(
            events, key=lambda event: (event["event_time"], event["line_id"])
        ):
            if (
                not user_sessions
                or event["event_time"] - user_sessions[-1][-1]["event_time"] > 1800
            ):
                user_sessions.append([])
            user_sessions[-1].append(event)
        for session_no, session in enumerate(user_sessions, start=1):
            metrics = {
                "start_epoch": session[0]["event_time"],
                "end_epoch": session[-1]["event_time"],
                "event_count": len(session),
            }
            boundary_events = {
                "first_event": session[0]["event"],
                "last_event": session[-1]["event"],
            }
            yield {
                "distinct_id": user_id,
                "session_no": session_no,
                **metrics,
                **boundary_events,
            }


@register_model(reporting.voucher_transactions_table)
def transactions(folder):
    def get_latest_by_key(table, key):
        return {
            row[key]: row
            for row in sorted(
                input_rows(folder, table), key=lambda row: row["extract_date"]
            )
        }

    def get_min_by_key(rows, key, column):
        non_null_rows = [row for row in rows if None not in (row[key], row[column])]
        return {
            str(key_value): min(row[column] for row in group)
            for (key_value,), group in group_by(non_null_rows, key).items()
        }

    headers = get_latest_by_key("order_headers", "orderid")
    order_no = {}
    for (customer_id,), orders in group_by(headers.values(), "customerid").items():
        orders.sort(
            key=lambda order: (
                order["createdat"] is None,
                order["createdat"] or 0,
                order["orderid"],
            )
        )
        order_no |= {
            order["orderid"]: rank
            for rank, order in enumerate(orders, start=1)
            if customer_id is not None
        }
    boms = {
        bom["productid"]: bom
        for _, bom in sorted(get_latest_by_key("order_boms", "orderbomid").items())
    }
    merchant_cities = get_min_by_key(merchants(folder), "merchantid", "citytown")
    birth_years = get_min_by_key(customers(folder), "customerid", "dob_year")
    for line in get_latest_by_key("order_lines", "orderlineid").values():
        row = Sparse(
            boms.get(line["productid"], {}) | headers.get(line["orderid"], {}) | line
        )
        lookup_values = {
            "merchant_city": merchant_cities.get(row["merchantid"]),
            "birth_year": birth_years.get(row["customerid"]),
        }
        yield Sparse(row, order_no=order_no.get(row["orderid"]), **lookup_values)


@register_model(reporting.declared_feeds_onboarding)
def declared_tables(folder):
    def build_output_row(table_name, load_date, row, *fields):
        return dict(
            zip(("row_key", "number_value", "text_value"), map(row.get, fields)),
            table_name=table_name,
            load_date=load_date,
        )

    for (extract_date, *_), rows in accepted(deliveries(folder, "inventory")):
        yield from (
            build_output_row(
                "stock_by_day",
                extract_date,
                row,
                "inventory_id",
                "quantity",
                "discount_detail",
            )
            for row in rows
        )
    for (_, previous_snapshot), ((extract_date,), _) in pairwise(
        sorted(group_by(input_rows(folder, "page_layouts"), "extract_date").items())
    ):
        for row in explode(previous_snapshot, "sectiondefinitions"):
            yield build_output_row(
                "layout_history",
                extract_date - timedelta(days=1),
                row,
                "layoutid",
                "sectionid",
                "displayname",
            )
    for medium in (1, 2, 3):
        medium_dumps = [
            (
                extract_date,
                [row for row in rows if row["communicationmedium"] == medium],
            )
            for extract_date, rows in dumps(folder, "message")
        ]
        for row in upsert_all(medium_dumps, "_id"):
            yield build_output_row(
                f"medium_{medium}",
                row["extract_date"],
                row,
                "_id",
                "lifecyclestatus",
                "statusmessage",
            )


@pytest.mark.parametrize("query", MODELS, ids=lambda query: query.__name__)
def test_query_matches_reference_model(query, spark, data_folders):
    assert_matches_model(query, MODELS[query], spark, data_folders)


@pytest.mark.parametrize(
    "tonight", [{}, {"mode": "FULL"}, {"start_epoch": 1709231400}], ids=str
)
def test_all_cursor_modes_load_the_same_rows(spark, data_folders, warehouse, tonight):
    folder = data_folders[0]
    models = {
        "message_status": message_statuses,
        "message": messages,
        "attribution": attribution_log,
        "app_event_lines": app_events,
    }
    for run_date, settings in ((LAST_NIGHT, {}), (TONIGHT, tonight)):
        manifest = default_manifest(spark, list(models), **settings)
        report = run_nightly(
            manifest,
            run_start_epoch(run_date),
            warehouse,
            Inputs(spark, str(folder)),
            FEEDS,
        )
        report.raise_unexpected()
    for name, model in models.items():
        assert_rows_equal(
            warehouse.table(name).read().select("line_id"),
            [row["line_id"] for row in model(folder)],
            name,
        )
    assert warehouse.table("message_status").read().count() == 589


def test_refresh_all_feeds_row_counts_match_reference_models(spark, data_folders):
    ((folder, _, rows),) = run_query_on_folders(
        nightly.nightly_refresh_all_feeds, spark, data_folders[:1]
    )
    expected = {
        "merchant": get_last_delivery_records(dumps(folder, "merchant")),
        "customer": upsert_all(dumps(folder, "customer"), "customerid"),
        "category": categories(folder),
        "message": messages(folder),
        "message_status": message_statuses(folder),
        "city_visit": city_visits(folder),
        "payment": gateway_tables(folder),
        "attribution": attribution_log(folder),
        "app_event_lines": app_events(folder),
        "wallet": upsert_all(accepted(deliveries(folder, "wallet")), "subwalletid"),
        "inventory": get_last_delivery_records(
            accepted(deliveries(folder, "inventory"))
        ),
    }
    row_counts = {
        row["data_object"]: row["table_rows"]
        for row in rows
        if row["data_object"] in expected
    }
    assert row_counts == {name: len(table) for name, table in expected.items()}


@pytest.mark.parametrize(
    ("merge", "size"),
    [(merges.replace_versions, 598), (merges.append_and_compact, 375)],
)
def test_merges_over_all_columns_and_keys_return_expected_row_counts(
    spark, data_folders, merge, size
):
    assert len(run_query_on_folders(merge, spark, data_folders[:1])[0][2]) == size


def test_unwraps_number_long_values(frame):
    line = '{"a":{"$numberLong":"9007199254740993"},"b":[{"$numberLong": "-007"},{"$numberLong":"0"}],"c":"5"}'
    assert_rows_equal(
        frame("doc STRING", line).selectExpr(unwrap_longs("doc")),
        ['{"a":9007199254740993,"b":[-7,0],"c":"5"}'],
    )


def test_normalize_json_keys_preserves_values(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        reshaping.normalize_json_keys, spark, data_folders
    ):
        expected = {
            (row["line_id"], row["clean_name"]): row["value"]
            for row in event_properties(folder)
            if row["kept"]
        }
        assert sorted((row["line_id"], row["name"]) for row in rows) == sorted(expected)
        for row in rows:
            value = json_model.unwrap(expected[row["line_id"], row["name"]])
            if not isinstance(value, list | dict):
                assert row["value"] == (
                    json.dumps(value) if isinstance(value, bool) else value
                )


def test_statuses_written_as_floats_load_as_integers(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        reshaping.repair_integral_floats, spark, data_folders
    ):
        expected = {
            line["line_id"]: line["lifecyclestatus"]
            for line in read_feed_lines(folder, "message")
        }
        assert {row["line_id"]: row["lifecyclestatus"] for row in rows} == expected
        assert not rows or any(
            row["as_written"] == "2.0" and row["lifecyclestatus"] == 2 for row in rows
        )


def confirmed_amounts(folder):
    lines = read_feed_lines(folder, "payment")
    amounts = {}
    latest_lines = [
        line
        for line in lines
        if line["extract_date"] == max(line["extract_date"] for line in lines)
    ]
    for row in flatten_struct(
        filter_routed_payments(filter_valid(latest_lines)), "gatewayresponse"
    ):
        if row["paymentmode"] == "1" and row["status"] == "success":
            typed_row = json_model.assess(row, {"txnid": "long", "amount": "double"})
            order_id = typed_row["txnid"]
            amount = typed_row["amount"]
        elif row["paymentmode"] == "2" and row["status"] == "SUCCESS":
            order_id = row["orderid"]
            amount = row["txnamount"]
        elif row["paymentmode"] == "3" and row["statuscode"] == 0:
            order_id, amount = row["orderid"], row["amount"]
        else:
            continue
        if order_id is not None and amount is not None:
            amounts.setdefault(order_id, []).append(amount)
    return amounts


def test_reconciles_payments_with_latest_order_headers(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        analytics.payment_order_reconcile, spark, data_folders
    ):
        headers = sorted(
            input_rows(folder, "order_headers"),
            key=lambda header: header["extract_date"],
        )
        payables = {header["orderid"]: header["payable"] for header in headers}
        amounts = confirmed_amounts(folder)
        assert sorted(row["orderid"] for row in rows) == sorted(amounts)
        for row in rows:
            paid = sum(amounts[row["orderid"]])
            due = payables.get(row["orderid"])
            if due is None:
                expected_status = (
                    "unpriced" if row["orderid"] in payables else "unknown_order"
                )
            else:
                expected_status = (
                    "matched"
                    if abs(paid - due) < 0.005
                    else "overpaid" if paid > due else "underpaid"
                )
            assert tuple(row.values())[1:] == (
                len(amounts[row["orderid"]]),
                pytest.approx(paid),
                due,
                expected_status,
            )
