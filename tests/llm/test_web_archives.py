"""Test WACZ packages written by nightloom and by Python's zipfile module, including corrupt ones."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from nightloom.llm.warc import Record, pack_record, payload_digest
from nightloom.llm.web_archives import locate_records, read_records, write_packages
from nightloom.llm.zip_directory import read_directory

NOON = datetime(2024, 3, 31, 12, tzinfo=UTC)


def build_zip(members, comment=b""):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name,
                content,
                (
                    zipfile.ZIP_STORED
                    if name.startswith("archive/")
                    else zipfile.ZIP_DEFLATED
                ),
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "archive/é.warc": b"stored " * 30_000,
        "packed.txt": bytes(range(256)) * 2000,
        "empty": b"",
    }
    data = build_zip(
        members, comment=b"PK\x05\x06 is also in this comment, with room after it"
    )
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(member.chunks(file)) for member in read_directory(file)
    } == members


def test_corrupt_zip_or_warc_record_raises():
    # These files are corrupted on purpose.
    data = build_zip({"archive/a": b"content"})
    record = pack_record({"WARC-Type": "resource"}, b"block")
    for corrupted in (b"", data[:-5], data[20:], data.replace(b"content", b"CONTENT")):
        with pytest.raises(ValueError):
            file = pa.BufferReader(corrupted)
            [list(member.chunks(file)) for member in read_directory(file)]
    for corrupted in (record[:-9], gzip.decompress(record)[:-7], b"no record"):
        with pytest.raises(ValueError):
            Record.parse(corrupted)


def test_round_trip_with_revisits(spark, pages, tmp_path):
    duplicate_html = "<p>the same é</p>"
    large_html = "long " * 500_000
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (page_id, f"http://example.org/{page_id}", duplicate_html)
        for page_id in range(10, 30)
    ]
    rows += [
        rows[0],
        (None, "u", duplicate_html),
        (1, None, None),
        (2, "a b\r\nX: y", ""),
        (3, "u", large_html),
        (4, "u", warc_like_html),
    ]
    folder = tmp_path / "my packages"
    manifest = write_packages(
        pages(*rows), str(folder), NOON, min_revisit_bytes=1, package_records=4
    ).collect()
    assert max(row.n_records for row in manifest) == 4
    (folder / "part-000000-lost-attempt.wacz").write_bytes(b"PK")

    records = read_records(locate_records(spark, str(folder))).collect()
    page_id_by_record_id = {record.record_id: record.page_id for record in records}
    actual = [
        (
            row.page_id,
            row.payload_digest,
            row.payload,
            page_id_by_record_id.get(row.refers_to),
        )
        for row in records
    ]
    payloads = [
        (page_id, (html or "").encode(), html == duplicate_html and page_id != 29)
        for page_id, _, html in rows
    ]
    assert Counter(actual) == Counter(
        (
            page_id,
            payload_digest(payload),
            *((None, 29) if is_revisit else (payload, None)),
        )
        for page_id, payload, is_revisit in payloads
    )
    assert {row.url for row in records if row.page_id in (1, 2)} == {
        "about:blank",
        "a%20b%0D%0AX:%20y",
    }

    with zipfile.ZipFile(folder / manifest[0].name) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )


def test_reads_third_party_package_using_its_cdx_indexes(spark, tmp_path):
    warc_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    chunked = pack_record(
        warc_headers,
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
    )
    uncompressed = gzip.decompress(
        pack_record({"WARC-Type": "resource", "WARC-Target-URI": "two"}, b"as it is")
    )
    entry = json.dumps(
        {
            "url": "one",
            "filename": "a.warc.gz",
            "offset": "7",
            "length": str(len(chunked)),
        }
    )
    members = {
        "archive/a.warc.gz": b"skipped" + chunked,
        "archive/b.warc": uncompressed,
        "indexes/a.cdx.gz": gzip.compress(b"!meta 0 {}\n")
        + gzip.compress(f"one 2024 {entry}\n".encode()),
        "indexes/b.cdx": f" CDX N b a m s k r M S V g\ntwo 2024 two text/plain 200 - - - {len(uncompressed)} 0 b.warc",
    }
    (tmp_path / "foreign.wacz").write_bytes(build_zip(members))
    locations = locate_records(spark, str(tmp_path))
    assert {row.payload for row in read_records(locations).collect()} == {
        b"abc",
        b"as it is",
    }
    assert [
        row.record_type
        for row in read_records(locations.filter("url = 'two'")).collect()
    ] == ["resource"]


def test_empty_input(spark, pages, tmp_path):
    assert write_packages(pages(), str(tmp_path / "out"), NOON).count() == 0
    assert read_records(locate_records(spark, str(tmp_path / "out"))).count() == 0
