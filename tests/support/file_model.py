"""Plain Python reference implementation of landed-file parsing and validation."""

import csv
import gzip
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.compare import input_rows
from tests.support.json_model import AFFILIATE_SCHEMA, CONVERSION_SCHEMA, assess, parse

_DAY_AND_SHARD_PATTERN = r"(?P<day>\d{8})_\d+"
_APP_AND_MONTH_PATTERN = r"[^_]+_(?P<month>\d{6})"
FILE_NAME_PATTERNS = {
    "wallet": r"wallet_\d+\.csv\.gz",
    "inventory": r"inventory_\d+\.csv\.gz",
    "mail_events": rf"data_{_DAY_AND_SHARD_PATTERN}\.dat\.zip",
    "mail_lookup": rf"keys_{_DAY_AND_SHARD_PATTERN}\.dat\.zip",
    "uninstalls": rf"uninstalls_{_DAY_AND_SHARD_PATTERN}\.csv",
    "ad_report": rf"(?P<report>account|campaign|adgroup|ad|keywords)_{_DAY_AND_SHARD_PATTERN}\.csv",
    "conversions": rf"conversions_{_DAY_AND_SHARD_PATTERN}\.json",
    "affiliates": rf"affiliates_{_DAY_AND_SHARD_PATTERN}\.json",
    "store_stats": rf"(?P<report>crashes|push|installs|ratings)_{_APP_AND_MONTH_PATTERN}_(?P<dimension>.+)\.csv",
    "store_reviews": rf"reviews_{_APP_AND_MONTH_PATTERN}\.csv",
    "store_crashes": rf"(?P<report>crashes|hangs)_{_APP_AND_MONTH_PATTERN}\.csv",
}

# CSV columns in file order for each feed or ad report type. The data type defaults to string.
_AD_GROUP_COLUMNS = "account group_id campaign_id campaign clicks conversions cost"
CSV_SCHEMAS = {
    "wallet": """subwalletid!:long credits:long userid usertype expiresat:long redeemlimit:long subwallettype
                 createdat:long createdby lastupdatedat:long lastupdatedby""",
    "inventory": """inventory_id:long booked_qty:long stock_date is_active item_key:long quantity:long price:long
                    discount_detail""",
    "mail_events": """event_type_id!:long event_ts issueid uid resultcode_ip mimetype_part email_redirect sendtime_url
                      eid_clicktime txid amount items_val2 val3 val4""",
    "mail_lookup": "issueid issuename timesent:long mailing_id:long subject mailing_name",
    "uninstalls": "deviceid os app_version userid install_date uninstall_date campaign last_event",
    "account": "account clicks conversions cost ctr impressions",
    "campaign": "account campaign_id campaign clicks conversions cost ctr impressions",
    "adgroup": f"{_AD_GROUP_COLUMNS} ctr impressions",
    "ad": f"{_AD_GROUP_COLUMNS} ctr item_text item_id impressions",
    "keywords": f"{_AD_GROUP_COLUMNS} item_text ctr item_id impressions",
    "store_stats": "stat_date!:date package_name! sender_id:long dimension_value metric_1 metric_2",
    "store_reviews": "package_name! device submitted submitted_millis:long star_rating:long review_text",
    "store_crashes": "package_name! reported reported_millis:long device app_version detail",
}
HEADERLESS_FEEDS = ("mail_events", "ad_report")


def get_csv_schema(
    feed: str, report: str | None = None, dimension: str | None = None
) -> dict[str, str]:
    fields = [
        field.partition(":")
        for field in CSV_SCHEMAS[report if feed == "ad_report" else feed].split()
    ]
    schema = {name: data_type or "string" for name, _, data_type in fields}
    if feed == "store_stats" and report != "push":
        del schema["sender_id"]
    if feed == "store_stats" and dimension.strip().lower() == "overview":
        del schema["dimension_value"]
    return schema


def _parse_csv_records(
    feed: str, file_name: str, content: bytes, schema: dict
) -> list[dict]:
    if file_name.endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [archive.read(member) for member in archive.namelist()]
    else:
        members = [gzip.decompress(content) if file_name.endswith(".gz") else content]
    records = []
    for member in members:
        text = member.decode("utf-16" if feed.startswith("store") else "utf-8")
        rows = [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
        for row in rows if feed in HEADERLESS_FEEDS else rows[1:]:
            records.append(
                assess(
                    {
                        field.rstrip("!"): cell or None
                        for field, cell in zip(schema, row)
                    },
                    schema,
                )
            )
    return records


def _parse_api_records(feed: str, content: bytes) -> list[dict]:
    payload = parse(content.decode())
    if payload is None:
        raise ValueError("not an object")
    for key in (
        ("response", "data", "data") if feed == "conversions" else ("response", "data")
    ):
        payload = payload.get(key) if isinstance(payload, dict) else None
    if payload in (None, [], {}):
        return []
    if feed == "conversions" and isinstance(payload, list):
        return [assess(item, CONVERSION_SCHEMA) for item in payload]
    if feed == "affiliates" and isinstance(payload, dict):
        return [assess(item, AFFILIATE_SCHEMA) for item in payload.values()]
    raise ValueError("no records where they belong")


def _parse_date(date_str: str) -> date | None:
    try:
        return datetime.strptime(date_str, "%Y%m%d").date()
    except ValueError:
        return None


def validate_file(file: dict) -> tuple[dict, list[dict]] | None:
    """Return file name metadata and records with their validation results, or None if the name is not recognised."""
    feed, file_name = file["feed"], file["file_name"]
    match = feed in FILE_NAME_PATTERNS and re.fullmatch(
        FILE_NAME_PATTERNS[feed], file_name
    )
    if (
        not match
        or "day" in (name_parts := match.groupdict())
        and not _parse_date(name_parts["day"])
    ):
        return None
    try:
        if file_name.endswith(".json"):
            return name_parts, _parse_api_records(feed, file["content"])
        schema = get_csv_schema(
            feed, name_parts.get("report"), name_parts.get("dimension")
        )
        return name_parts, _parse_csv_records(feed, file_name, file["content"], schema)
    except (ValueError, OSError, EOFError, csv.Error, zipfile.BadZipFile):
        return name_parts, [{"reason": "unreadable"}]


def deliveries(folder: Path, feed: str) -> list[tuple[tuple, list[dict]]]:
    """Return records and their validation results grouped by ``(fetched_on, day, report)``, oldest first."""
    records_by_delivery = {}
    for file in input_rows(folder, "landed_files"):
        if file["feed"] != feed or not (validation_result := validate_file(file)):
            continue
        (name_parts, records), fetched_on = validation_result, file["fetched_on"]
        day = "day" in name_parts and _parse_date(name_parts["day"])
        report = name_parts.get("report")
        allowed_months = (
            f"{fetched_on:%Y%m}",
            f"{fetched_on.replace(day=1) - timedelta(days=1):%Y%m}",
        )
        if name_parts.get("month", allowed_months[0]) not in allowed_months:
            continue
        metadata = {
            "fetched_on": fetched_on,
            "file_name": file["file_name"],
            "load_date": day,
        }
        metadata |= {
            "report": report,
            "report_type": report,
            "dimension_name": name_parts.get("dimension"),
        }
        null_defaults = dict.fromkeys(
            [*get_csv_schema("ad_report", "ad"), "sender_id", "dimension_value"]
        )
        records_by_delivery.setdefault((fetched_on, day, report), []).extend(
            {**null_defaults, **metadata, **record} for record in records
        )
    return sorted(records_by_delivery.items())
