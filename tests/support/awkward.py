"""Generate a small edge-case dataset with far more data quality issues than the samples.

All data is synthetic, and much of it is deliberately corrupted: nulls in every column, a missing
extract date, timestamps on cursor boundaries, malformed JSON and corrupt archives.
"""

import csv
import gzip
import io
import json
import zipfile
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import file_model, json_model
from tests.support.load_model import cursor_ms

TABLES = """
    order_headers order_lines order_boms location_pings deal_dumps page_layouts document_dumps app_event_lines
    mail_log landed_files feed_manifest run_history
""".split()
EXTRACT_DATES = [date(2024, 3, day) for day in (26, 27, 29, 30, 31)]

EDGE_CASE_STRINGS = [
    "",
    " a ",
    "A",
    "a",
    "null",
    "t",
    'say "hi", \\',
    "two\r\nlines\n",
    "é🙂",
    "2.0,",
    '{"$oid":"x"}',
    "$5",
]

# JSON literals that are valid for each type, followed by literals that are invalid for most or all types.
VALID_JSON_VALUES = {
    "string": [
        *map(json.dumps, EDGE_CASE_STRINGS),
        "1.50",
        "1e3",
        "-0",
        "true",
        "7",
        '"7"',
        '{ "$oid" : "7" }',
        "12345678901234567890",
    ],
    "long": [
        "0",
        "1",
        '"1"',
        "2.0",
        '"-3.0"',
        '{"$numberLong": "2"}',
        "9007199254740993.0",
        "-9223372036854775808",
    ],
    "long or blank": ['""', '"01"', "1"],
    "double": ["1", "2.5", '"3.50"', "-1E-2", '{"$numberLong":"4"}'],
    "boolean": ["true", "false"],
    "date": ['"2024-02-29"', '"2024-03-01"'],
    "timestamp": [
        '"2024-03-10 02:30:00"',
        '"2024-11-03 01:30:00"',
        '"2015-01-01 00:00:00"',
    ],
}
MISTYPED_JSON_VALUES = [
    *[
        "1.5",
        "9223372036854775808",
        '" 1"',
        '"1\\n"',
        '"true"',
        '"NaN"',
        '"1d"',
        '""',
        "[]",
        "[1]",
        "{}",
        '"{}"',
    ],
    *[
        '"2023-02-29"',
        '"2024-01-01 24:00:00"',
        '"2024-1-1"',
        '{"$numberLong":"x"}',
        '{"$oid":"a","b":1}',
        "false",
    ],
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[{}]",
    '"{}"',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    "{1:2}",
]
PROPERTY_NAMES = {
    "string": [
        "city",
        "$city",
        "src_city",
        "src city",
        "page type",
        "page-type",
        "page_type",
        "Is user Logged in",
        "x.y",
    ],
    "long": ["time", "$time"],
    "boolean": ["$wifi"],
    "double": ["duration", "Duration", "$Duration"],
}


def write_empty_inputs(folder: Path, like: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(like / f"{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )


def write_edge_case_inputs(folder: Path, like: Path, seed: int = 1) -> None:
    """Write edge-case data for every input table, using the schemas of the tables in ``like``."""
    generator = _InputGenerator(seed)
    for name in TABLES:
        schema = pq.read_schema(like / f"{name}.parquet")
        rows = (
            generator.order_versions(schema)
            if name.startswith("order_")
            else getattr(generator, name)(schema)
        )
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet",
            row_group_size=50,
        )


class _InputGenerator(Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def time_near(self, night: date) -> int | None:
        cursor = cursor_ms(night - timedelta(days=self.choice([1, 1, 1, 2, 3])))
        offset_ms = self.choice(
            [
                -10_001,
                -101,
                -100,
                -1,
                0,
                1,
                9_900,
                10_000,
                10_001,
                40_000_000,
                40_000_100,
            ]
        )
        return self.choice(
            [cursor + offset_ms] * 8 + [None, None, -1, 1420050590000, 1420050600000]
        )

    def value(self, data_type: pa.DataType):
        if self.chance(0.15):
            return None
        if pa.types.is_struct(data_type):
            return self.row(data_type)
        if pa.types.is_list(data_type):
            return [
                self.value(data_type.value_type)
                for _ in range(self.choice([0, 1, 2, 2, 3]))
            ]
        values_by_type = {
            "int64": [0, 1, 2, 7, 7, -3],
            "double": [
                0.0,
                1.9,
                -2.9,
                77.25,
                12.5,
                1e-9,
                2.0**63,
                float("nan"),
                float("-inf"),
            ],
            "bool": [True, True, False],
            "string": EDGE_CASE_STRINGS,
        }
        return self.choice(values_by_type.get(str(data_type), EXTRACT_DATES))

    def row(self, fields, **overrides) -> dict:
        return {field.name: self.value(field.type) for field in fields} | overrides

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return [row for row in rows for _ in range(self.choice([1, 1, 1, 2, 3]))]

    def order_versions(self, schema: pa.Schema) -> list[dict]:
        key = schema.names[0]
        ids = [-1, *range(40), 2**40, 2**62]
        rows = []
        for record_id in ids:
            for extract_date in self.sample(EXTRACT_DATES, self.randint(1, 4)):
                null_choices = [] if key == "orderbomid" else [None]
                foreign_keys = {
                    "orderid": self.choice([*range(12), *null_choices]),
                    "productid": self.choice([*range(30), *null_choices]),
                }
                timestamps = {
                    "createdat": self.time_near(extract_date),
                    "updatedat": self.time_near(extract_date),
                }
                parent_id = self.choice(
                    [None, 99, record_id, record_id + 1, *[record_id - 1] * 8]
                )
                rows.append(
                    self.row(
                        schema,
                        **foreign_keys,
                        **timestamps,
                        parentorderid=parent_id,
                        extract_date=extract_date,
                    )
                    | {key: record_id}
                )
        return self.with_repeats(rows)

    def nightly_rows(self, schema: pa.Schema) -> list[dict]:
        return [
            self.row(schema, extract_date=extract_date)
            for extract_date in EXTRACT_DATES
            for _ in range(20)
        ]

    def location_pings(self, schema: pa.Schema) -> list[dict]:
        rows = self.nightly_rows(schema)
        null_timestamp_date = self.choice(EXTRACT_DATES[1:])
        for row in rows:
            row["time_ms"] = (
                None
                if row["extract_date"] == null_timestamp_date
                else self.time_near(row["extract_date"])
            )
            if row["time_ms"] and row["extract_date"] != EXTRACT_DATES[0]:
                row["time_ms"] = max(
                    row["time_ms"], cursor_ms(row["extract_date"] - timedelta(days=2))
                )
        return self.with_repeats(rows)

    def deal_dumps(self, schema: pa.Schema) -> list[dict]:
        rows = self.nightly_rows(schema)
        all_deleted_date = self.choice(EXTRACT_DATES)
        flagged_rows = [
            {
                **row,
                "isdeleted": row["extract_date"] == all_deleted_date
                or self.choice([False] * 4 + [None]),
            }
            for row in rows
        ]
        return self.with_repeats(flagged_rows)

    def page_layouts(self, schema: pa.Schema) -> list[dict]:
        return self.with_repeats(self.nightly_rows(schema))

    def mail_log(self, schema: pa.Schema) -> list[dict]:
        type_ids = [1, 2, 3, 10, 10, 10, 20, 30, 50, 99]
        return self.with_repeats(
            [
                self.row(schema, event_type_id=type_id, drop_date=day)
                for day in EXTRACT_DATES
                for type_id in type_ids * 2
            ]
        )

    def json_value(self, schema, error_rate: float, night: date, name: str = "") -> str:
        if self.chance(error_rate):
            return self.choice([*MISTYPED_JSON_VALUES, "null"])
        if not name.endswith("!") and self.chance(0.1):
            return "null"
        if isinstance(schema, dict):
            return self.json_object(schema, error_rate, night)
        if isinstance(schema, list):
            return (
                "["
                + ", ".join(
                    self.json_value(schema[0], error_rate, night)
                    for _ in range(self.randint(0, 3))
                )
                + "]"
            )
        if schema == "payload":
            return json.dumps(
                self.json_line(json_model.PAYLOAD_SCHEMA, error_rate, night)
            )
        if name == "createdAt":
            return str(
                max(self.time_near(night) or 0, cursor_ms(night - timedelta(days=3)))
            )
        if name in ("createdTime", "updateTime", "lastUpdatedAt"):
            return self.choice(["1420050599"] * 3 + ["1420050600"])
        return self.choice(VALID_JSON_VALUES[schema])

    def json_object(
        self, schema: dict, error_rate: float, night: date, **overrides: str
    ) -> str:
        members = {
            name.rstrip("!"): self.json_value(field_schema, error_rate, night, name)
            for name, field_schema in schema.items()
            if name.endswith("!") or self.chance(0.9)
        }
        extra_fields = {
            self.choice(["extra", "Name", "CID", "a.b", ""]): self.choice(
                [*MISTYPED_JSON_VALUES, "null"]
            )
        }
        pairs = [
            json.dumps(name) + self.choice([":", " :\t"]) + text
            for name, text in (extra_fields | members | overrides).items()
        ]
        return "{" + ",".join(self.sample(pairs, len(pairs))) + self.choice(["}", " }"])

    def json_line(
        self, schema: dict, error_rate: float, night: date, **overrides: str
    ) -> str:
        text = self.json_object(schema, error_rate, night, **overrides)
        if self.chance(error_rate * 2):
            return self.choice(
                [
                    self.choice(INVALID_JSON_OBJECTS),
                    text[: self.randrange(len(text))],
                    text + "}",
                ]
            )
        return self.choice([text, f" {text} "])

    def payment_line(self, error_rate: float, night: date) -> str:
        mode = self.choice(['"1"', '"2"', '"3"', "1", "3", '"10"', "1.0", "null"])
        gateway_schema = json_model.GATEWAY_SCHEMAS.get(
            mode.strip('"'), {"amount": "boolean"}
        )
        success_fields = (
            {"status": '"success"', "STATUS": '"SUCCESS"', "statuscode": "0"}
            if self.chance(0.7)
            else {}
        )
        response = self.json_object(gateway_schema, error_rate, night, **success_fields)
        overrides = {"gatewayResponse": response} if self.chance(0.8) else {}
        return self.json_line(
            json_model.SCHEMAS["payment"],
            error_rate,
            night,
            paymentMode=mode,
            **overrides,
        )

    def document_dumps(self, schema: pa.Schema) -> list[dict]:
        lines = []
        for feed, feed_schema in {
            **json_model.SCHEMAS,
            "novelty": {"a": "long"},
        }.items():
            dirty_date, missing_date = self.sample(EXTRACT_DATES, 2)
            for extract_date in sorted(set(EXTRACT_DATES) - {missing_date}):
                error_rate = (
                    0.12
                    if extract_date == dirty_date
                    else (
                        0.02 if feed in ("merchant", "message", "message_status") else 0
                    )
                )
                for _ in range(
                    40 if extract_date == dirty_date or feed == "payment" else 12
                ):
                    text = (
                        self.payment_line(error_rate, extract_date)
                        if feed == "payment"
                        else self.json_line(feed_schema, error_rate, extract_date)
                    )
                    lines.append(
                        {
                            "line_id": len(lines),
                            "feed": feed,
                            "extract_date": extract_date,
                            "doc": text,
                        }
                    )
        return lines

    def app_event_lines(self, schema: pa.Schema) -> list[dict]:
        properties = [
            (name, data_type)
            for data_type, names in PROPERTY_NAMES.items()
            for name in names
        ]
        lines = []
        deliveries = [
            (0, 1, 0.03, 40),
            (0, 2, 0.03, 30),
            (1, 2, 0, 30),
            (1, 4, 0.4, 90),
            (3, 4, 1, 3),
        ]
        for drop_index, fetch_index, error_rate, row_count in deliveries:
            for _ in range(row_count):
                text = self.json_line(
                    {"event": "string", "properties": dict(self.sample(properties, 9))},
                    error_rate,
                    EXTRACT_DATES[drop_index],
                )
                lines.append(
                    {
                        "line_id": len(lines),
                        "drop_date": EXTRACT_DATES[drop_index],
                        "fetched_on": EXTRACT_DATES[fetch_index],
                        "doc": text,
                    }
                )
        return lines

    def csv_cell(self, name: str, data_type: str, error_rate: float) -> str:
        if self.chance(error_rate):
            return self.choice(["", "x", " 1", "1.5", "2023-02-29"])
        values_by_type = {
            "long": ["1", "2", "3.0", "10", "30", "-4"],
            "date": ["2024-02-28", "2024-02-29"],
            "string": EDGE_CASE_STRINGS[1:],
        }
        return self.choice(
            values_by_type[data_type] + ([] if name.endswith("!") else [""])
        )

    def csv_text(
        self, schema: dict, header: bool, error_rate: float, row_count: int
    ) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n"]),
            quoting=self.choice([0, 1]),
        )
        writer.writerows([list(schema)] if header else [])
        for _ in range(row_count):
            cells = [
                self.csv_cell(name, data_type, error_rate)
                for name, data_type in schema.items()
            ]
            writer.writerows(
                self.choice(
                    [
                        [cells],
                        [cells],
                        [cells, [], cells],
                        [cells[:3]],
                        [[*cells, "more"]],
                    ]
                )
            )
        return buffer.getvalue()

    def api_response(self, feed: str, error_rate: float, row_count: int) -> str:
        schema = (
            json_model.CONVERSION_SCHEMA
            if feed == "conversions"
            else json_model.AFFILIATE_SCHEMA
        )
        items = [
            self.json_value(schema, error_rate, EXTRACT_DATES[0])
            for _ in range(row_count)
        ]
        if not items:
            return self.choice(
                ["{}", '{"response":{"data":[]}}', '{"response":{"data":null}}']
            )
        if feed == "conversions":
            return '{"response":{"data":{"data":[' + ",\n".join(items) + "]}}}"
        return (
            '{"response":{"data":{'
            + ",".join(f'"k.{n}":{item}' for n, item in enumerate(items))
            + "}}}"
        )

    def file_content(
        self, feed: str, name: str, report: str, dimension: str, scenario: str
    ) -> bytes:
        error_rate, row_count = {"dirty": (0.4, 45), "empty": (0, 0)}.get(
            scenario, (0, 4)
        )
        if name.endswith(".json"):
            content = self.api_response(feed, error_rate, row_count).encode()
        else:
            schema = file_model.get_csv_schema(feed, report, dimension)
            header = feed not in file_model.HEADERLESS_FEEDS
            text = self.csv_text(schema, header, error_rate, row_count) + (
                '"unclosed' if scenario == "damaged" else ""
            )
            content = text.encode("utf-16" if feed.startswith("store") else "utf-8")
            if name.endswith(".zip"):
                with zipfile.ZipFile(zip_buffer := io.BytesIO(), "w") as archive:
                    archive.writestr("first.dat", content)
                    archive.writestr(
                        "folder/second.dat",
                        self.csv_text(schema, header, 0, row_count // 4),
                    )
                content = zip_buffer.getvalue()
            content = gzip.compress(content) if name.endswith(".gz") else content
        return content[: -self.choice([1, 2, 5])] if scenario == "damaged" else content

    def landed_files(self, schema: pa.Schema) -> list[dict]:
        templates = {
            "wallet": ["wallet_{n}.csv.gz"],
            "inventory": ["inventory_{n}.csv.gz"],
            "mail_events": ["data_{day}_{n}.dat.zip"],
            "mail_lookup": ["keys_{day}_{n}.dat.zip"],
            "uninstalls": ["uninstalls_{day}_{n}.csv"],
            "ad_report": [
                "ad_{day}_{n}.csv",
                "account_{day}_{n}.csv",
                "keywords_{day}_{n}.csv",
            ],
            "conversions": ["conversions_{day}_{n}.json"],
            "affiliates": ["affiliates_{day}_{n}.json"],
            "store_stats": [
                "push_app{n}_{month}_{dimension}.csv",
                "ratings_app{n}_{month}_{dimension}.csv",
            ],
            "store_reviews": ["reviews_app{n}_{month}.csv"],
            "store_crashes": ["crashes_app{n}_{month}.csv", "hangs_app{n}_{month}.csv"],
        }
        feed_templates = [
            (feed, template) for feed in templates for template in templates[feed]
        ]
        files = []
        for (feed, template), fetched_on in product(feed_templates, EXTRACT_DATES):
            day = self.choice(["20240324", "20240325", "20240329"])
            scenario = self.choice(["sound"] * 4 + ["dirty", "empty"])
            for shard in range(3):
                dimension = self.choice(
                    ["overview", "Overview", "os_version", " OS_Version"]
                )
                name = template.format(
                    n=shard,
                    day=day,
                    month=self.choice(["202401", "202402", "202403"]),
                    dimension=dimension,
                )
                content = self.file_content(
                    feed,
                    name,
                    name.split("_")[0],
                    dimension,
                    "damaged" if self.chance(0.06) else scenario,
                )
                name = self.choice(
                    [name] * 12
                    + [f"{name}.part", f"old_{name}", name.replace(day, "20240231")]
                )
                files.append(
                    {
                        "file_id": len(files),
                        "feed": feed,
                        "fetched_on": fetched_on,
                        "file_name": name,
                        "content": content,
                    }
                )
        return files

    def feed_manifest(self, schema: pa.Schema) -> list[dict]:
        feed_names = [
            "order_headers",
            "order_lines",
            "order_boms",
            "wallet",
            "novelty",
            "unknown",
            *json_model.SCHEMAS,
        ]
        epochs = ["DEFAULT"] * 4 + [
            None,
            "",
            "0",
            "-5",
            "+7",
            "007",
            "1711650000",
            "1711823520",
            "9" * 30,
            "١٢",
            "5\n",
        ]
        rows = []
        for name in feed_names:
            flags = {
                f"{stage}_flag": self.choice(["RUN"] * 12 + ["SKIP", "Run", None])
                for stage in ("run", "extract", "load")
            }
            settings = {
                "etl_mode": self.choice(["PARTIAL", "PARTIAL", "FULL", "full", None]),
                "start_epoch": self.choice(epochs),
            }
            rows.append(
                self.row(
                    schema,
                    data_object=name,
                    transform_flag=self.choice(["RUN", "SKIP", None]),
                    **flags,
                    **settings,
                )
            )
        return rows

    def run_history(self, schema: pa.Schema) -> list[dict]:
        rows = []
        for _ in range(200):
            start_epoch = (
                cursor_ms(
                    self.choice(
                        [date(2024, 2, 1), date(2024, 3, 10), *EXTRACT_DATES[:4]]
                    )
                )
                // 1000
                + 10
            )
            task = {
                "data_object": self.choice(
                    [
                        "order_headers",
                        "order_lines",
                        "customer",
                        "message",
                        "Wallet",
                        "é",
                        None,
                    ]
                ),
                "etl_task": self.choice(["load", "load", "extract", "Load", None]),
                "data_object_task_status": self.choice(
                    ["success"] * 3 + ["failed", "failed-skipped", "FAILED", None]
                ),
                "data_object_task_start_epoch": self.choice(
                    [None, start_epoch, start_epoch + 8_880, start_epoch + 43_200]
                ),
                "data_object_task_end_epoch": self.choice(
                    [None, start_epoch, start_epoch + 50_000]
                ),
            }
            rows.append(
                self.row(
                    schema,
                    job_id=self.randint(1, 12),
                    etl_job_start_epoch=start_epoch,
                    **task,
                )
            )
        return self.with_repeats(rows)
