"""Tests for extract, database and landed file sources. All data is synthetic, and some is deliberately corrupt."""

import gzip
import io
import zipfile
from datetime import UTC, date, datetime
from itertools import product

import pytest

from nightloom.catalogue.documents import CITY_VISITS
from nightloom.catalogue.reports import STORE_REVIEWS, UNINSTALLS
from nightloom.operators.quality import get_valid_rows
from nightloom.schema import DocumentSchema
from nightloom.sinks.extracts import write_extract
from nightloom.sources.extracts import read_csv, read_documents, read_extract
from nightloom.sources.inputs import Inputs
from nightloom.sources.landing import read_dump_folder, read_landing_folder
from nightloom.sources.unpack import CsvFormat, unpack_records
from tests.support.compare import assert_rows_equal

EDGE_CASE_STRINGS = [
    "",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\0",
    "#",
    "null",
    "\ufeff",
    "é🙂",
]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_extract_round_trips_special_characters(spark, frame, tmp_path, file_format):
    values = [
        None,
        *map("".join, product(EDGE_CASE_STRINGS, repeat=3)),
        "long " * 100_000,
    ]
    df = frame(
        "a STRING, b STRING", *zip(values, reversed(values)), ("a", "b"), (None, None)
    )
    write_extract(df, str(tmp_path / "extract"), file_format)
    assert all(
        path.name.endswith(f".{file_format}.gz")
        for path in (tmp_path / "extract").glob("part-*")
    )
    assert_rows_equal(
        read_extract(spark.read, str(tmp_path / "extract"), file_format, df.schema), df
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_extract_round_trips_boundary_values(spark, frame, tmp_path, file_format):
    df = frame(
        "n LONG, x DOUBLE, b BOOLEAN, d DATE, t TIMESTAMP",
        (
            2**63 - 1,
            5e-324,
            True,
            date(1, 1, 1),
            datetime(2024, 11, 3, 8, 30, 0, 123456, tzinfo=UTC),
        ),
        (
            -(2**63),
            float("nan"),
            False,
            date(9999, 12, 31),
            datetime(2024, 11, 3, 9, 30, tzinfo=UTC),
        ),
        (0, float("-inf"), None, None, None),
        (None, float("inf"), None, None, None),
    )
    write_extract(df, str(tmp_path / "extract"), file_format)
    assert_rows_equal(
        read_extract(spark.read, str(tmp_path / "extract"), file_format, df.schema), df
    )
    if file_format == "csv":
        assert_rows_equal(
            get_valid_rows(read_csv(spark, str(tmp_path / "extract"), df.schema)), df
        )


def test_single_column_csv_extract_preserves_nulls(spark, frame, tmp_path):
    df = frame("a STRING", None, "", "a", None)
    write_extract(df, str(tmp_path / "extract"), "csv")
    assert_rows_equal(
        read_extract(spark.read, str(tmp_path / "extract"), "csv", df.schema), df
    )
    assert_rows_equal(
        get_valid_rows(read_csv(spark, str(tmp_path / "extract"), df.schema)), df
    )


def test_csv_row_is_invalid_only_when_value_violates_schema(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        'x,y,z\n1\n2,b,3,extra\n3,"two\nlines",4\nfour,d,5\n,e,6\n'
    )
    validated_df = read_csv(
        spark, str(tmp_path), "id BIGINT NOT NULL, text STRING, n BIGINT"
    )
    assert_rows_equal(
        get_valid_rows(validated_df),
        [(1, None, None), (2, "b", 3), (3, "two\nlines", 4)],
    )
    assert_rows_equal(
        validated_df.select("_bad_fields", "_raw").dropna(),
        [("id", "[four, d, 5]"), ("id", "[null, e, 6]")],
    )


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
def test_reads_csv_files_with_different_line_endings(spark, tmp_path, encoding):
    for name, newline in (("unix", "\n"), ("windows", "\r\n")):
        (tmp_path / f"{name}.csv").write_bytes(
            newline.join(["id,text", "1,é", '2,"x"', ""]).encode(encoding)
        )
    validated_df = read_csv(
        spark, str(tmp_path), "id BIGINT, text STRING", encoding=encoding
    )
    assert_rows_equal(get_valid_rows(validated_df), [(1, "é"), (2, "x")] * 2)


def test_reads_gzipped_dump_with_schema(spark, tmp_path):
    (tmp_path / "dump.json.gz").write_bytes(
        gzip.compress(b'{"_id": {"$oid": "ab"}, "other": 1}\ncut off\n')
    )
    validated_df = read_documents(spark, str(tmp_path), DocumentSchema("_id STRING"))
    assert_rows_equal(
        validated_df, [("ab", None, None, None), (None, "not_json", None, "cut off")]
    )


def build_zip(*members: str) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("folder")
        for index, member in enumerate(members):
            archive.writestr(f"folder/{index}.csv", member)
    return buffer.getvalue()


UNREADABLE = [(None, "unreadable")]
NO_RECORDS = [(None, "no_records")]


@pytest.mark.parametrize(
    ("csv_format", "files"),
    [
        (
            CsvFormat(),
            {
                b'\r\nh\r\n a ,\\,"x""y"\r\n\r\n"1\r\n2"': [
                    ([" a ", "\\", 'x"y'], None),
                    (["1\r\n2"], None),
                ],
                b"h\n": NO_RECORDS,
                b"": NO_RECORDS,
                b'h\nfine\n"unclosed': UNREADABLE,
                b"h\nfine\n\xff": UNREADABLE,
            },
        ),
        (
            CsvFormat(encoding="utf-16"),
            {
                "\ufeffh\n🙂".encode("utf-16-le"): [(["🙂"], None)],
                "\ufeffh\né".encode("utf-16-be"): [(["é"], None)],
                b"h\nab": UNREADABLE,
            },
        ),
        (
            CsvFormat("gzip", header=False),
            {
                gzip.compress(b"a"): [(["a"], None)],
                gzip.compress(b"a")[:-4]: UNREADABLE,
                b"": UNREADABLE,
            },
        ),
        (
            CsvFormat("zip"),
            {
                build_zip("h\na", "h\nb"): [(["a"], None), (["b"], None)],
                build_zip(): NO_RECORDS,
                build_zip("h\na")[:-30]: UNREADABLE,
            },
        ),
    ],
)
def test_file_is_fully_parsed_or_yields_one_error_record(frame, csv_format, files):
    records_df = unpack_records(
        frame("file INT, content BINARY", *enumerate(files)), csv_format
    )
    assert_rows_equal(
        records_df,
        [(index, *row) for index, rows in enumerate(files.values()) for row in rows],
    )


def test_file_spanning_multiple_batches_is_fully_read(frame):
    content = "\n".join([*map(str, range(50_000)), "x" * 500_000]).encode()
    records_df = unpack_records(
        frame("file INT, content BINARY", (1, content)), CsvFormat(header=False)
    )
    assert_rows_equal(
        records_df.selectExpr(
            "count(DISTINCT _cells)", "count(*)", "max(length(_cells[0]))"
        ),
        [(50_001, 50_001, 500_000)],
    )


@pytest.mark.parametrize(
    ("night", "months"),
    [
        (date(2024, 3, 31), ["202402", "202403"]),
        (date(2024, 1, 1), ["202312", "202401"]),
    ],
)
def test_run_reads_current_and_previous_month(spark, frame, night, months):
    file_names = {
        month: f"reviews_app_{month}.csv"
        for month in ("202311", "202312", "202401", "202402", "202403", "202404")
    }
    ddl = "feed STRING, fetched_on DATE, file_name STRING, content BINARY"
    inputs = Inputs(
        spark,
        tables={
            "landed_files": frame(
                ddl,
                *[("store_reviews", night, name, b"") for name in file_names.values()],
            )
        },
    )
    assert_rows_equal(
        STORE_REVIEWS.source.fetch(inputs).select("file_name"),
        [file_names[month] for month in months],
    )


def test_reads_landed_files_and_dumps_directly_from_folders(spark, tmp_path):
    files = {
        "files/feed=uninstalls/fetched_on=2024-03-31/uninstalls_20240329_0.csv": b"device\nd1\n",
        "files/feed=uninstalls/fetched_on=2024-03-31/notes.txt": b"ignored\ntoo\n",
        "dumps/feed=city_visit/extract_date=2024-03-31/part.json.gz": gzip.compress(
            b'{"cid": 7}\n'
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    tables = {
        "landed_files": read_landing_folder(spark, str(tmp_path / "files")),
        "document_dumps": read_dump_folder(spark, str(tmp_path / "dumps")),
    }
    uninstalls_df, visits_df = (
        feed.source.check(feed.source.fetch(Inputs(spark, tables=tables)))
        for feed in (UNINSTALLS, CITY_VISITS)
    )
    assert_rows_equal(
        uninstalls_df.select("load_date", "deviceid", "os"),
        [(date(2024, 3, 29), "d1", None)],
    )
    assert_rows_equal(visits_df.select("extract_date", "cid"), [(date(2024, 3, 31), 7)])


def test_landed_files_are_listed_and_read_only_on_executors(spark, tmp_path):
    files = {
        f"feed=a/fetched_on=2024-03-31/{index}/report.csv.gz": bytes([index]) * index
        for index in range(40)
    }
    for name, content in {**files, "feed=a/.hidden": b"x"}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    landed_df = read_landing_folder(spark, str(tmp_path))
    assert landed_df.inputFiles() == []
    assert_rows_equal(
        landed_df.select("file_path", "content"),
        [*files.items(), ("feed=a/.hidden", b"")],
    )
    assert read_landing_folder(spark, str(tmp_path / "missing")).isEmpty()
