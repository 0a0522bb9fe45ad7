"""Write web archives as ZIP packages (WACZ) and read them without extraction.

A package stores its WARC files without ZIP compression, with each record gzipped individually, alongside an
index of record offsets. A record's byte range can therefore be computed from the ZIP directory and the index,
and fetched with a single range read. This lets many tasks read one large package in parallel.
"""

import hashlib
import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nightloom.folders import list_folder, materialize, qualify_path, staging_folder
from nightloom.llm import storage, warc
from nightloom.llm.batches import SLICE_BYTES, split_batches
from nightloom.llm.corpus import materialize_lookup, text_or_empty
from nightloom.llm.zip_directory import STORED, read_directory
from nightloom.operators.keys import aggregate_by

Batches = Iterable[pa.RecordBatch]

_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_INDEX_PATH_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")

# Records that start in the same byte range of this size within a package are read by the same task.
_RANGE_BYTES = 4 << 20

_LOCATION_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
) -> DataFrame:
    """Write WACZ packages to a new folder, with one record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records that refer to it. Returns the manifest, with each
    package's ``name`` and ``n_records``.

    Null HTML is written as an empty payload. A null id sorts lowest and is read back as null. A null or empty URL
    becomes ``about:blank``; spaces and control characters in URLs are percent-encoded. Ties on id are broken by
    URL, and duplicate rows produce duplicate records. Other columns are ignored. Empty input produces no packages.
    """
    spark = pages.sparkSession
    folder = qualify_path(pages.sparkSession, folder)
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumn("content", sha2("payload", 256))
    rows = rows.withColumn("record", md5(to_json(struct("page_id", "url", "content"))))
    with staging_folder(spark, "revisits") as staging:
        candidates = rows.filter(F.length("payload") >= min_revisit_bytes).drop(
            "payload"
        )
        candidates = materialize(candidates, f"{staging}/candidates")
        originals = aggregate_by(
            candidates,
            "content",
            F.max(struct("page_id", "url", "record")).alias("original"),
        )
        revisits = candidates.join(originals, "content").filter(
            "record != original.record"
        )
        revisits = revisits.select("record", "original")
        row_bytes = 192 + octet_length(text_or_empty("original.url"))
        records = rows.join(
            materialize_lookup(revisits.distinct(), f"{staging}/revisits", row_bytes),
            "record",
            "left",
        )
        write_partition = partial(
            _write_packages, folder, captured_at.astimezone(UTC), package_records
        )
        manifest = records.drop("content").mapInArrow(
            write_partition, "name STRING, n_records BIGINT"
        )
        return materialize(manifest, f"{folder}/{storage.MANIFEST}")


def locate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package``, ``url``, ``offset`` and ``length`` of every indexed record in a folder's packages.

    Only ZIP directories and indexes are read, so filtering the result is a cheap way to fetch a few pages.
    Reads the packages listed in the folder's manifest, or all its ``.wacz`` files if there is no manifest.
    """
    folder = qualify_path(spark, folder)
    if list_folder(spark, f"{folder}/{storage.MANIFEST}"):
        packages = spark.read.parquet(f"{folder}/{storage.MANIFEST}").select(
            concat(lit(f"{folder}/"), "name")
        )
    else:
        packages = spark.read.load(
            folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
        )
        packages = packages.select("path")
    packages = packages.toDF("package").repartition(_num_partitions(spark), "package")
    return packages.mapInArrow(
        _read_record_locations, from_arrow_schema(_LOCATION_SCHEMA)
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Fetch the records at the locations returned by :func:`locate_records`.

    Returns ``page_id``, ``url``, ``captured_at``, ``record_type``, ``record_id``, ``refers_to`` (a record id),
    ``payload_digest`` (Base32 SHA-1) and ``payload``. A revisit has a null payload and the digest from its header.
    A corrupt package fails the job with an error that names the package.
    """
    # The rows are small but each triggers significant I/O, so Spark must not coalesce their partitions.
    ranges = locations.repartition(
        _num_partitions(locations.sparkSession),
        "package",
        expr(f"offset DIV {_RANGE_BYTES}"),
    )
    return ranges.sortWithinPartitions("package", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _num_partitions(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_packages(
    folder: str, captured_at: datetime, limit: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(split_batches(batches, "payload"))
    for first_page in pages:
        name = f"{storage.task_attempt_filename()}.wacz"
        with storage.create(f"{folder}/{name}") as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            record_count = _fill_package(
                package, chain([first_page], islice(pages, limit - 1)), captured_at
            )
        yield pa.record_batch({"name": [name], "n_records": [record_count]})


def _fill_package(
    package: zipfile.ZipFile, pages: Iterable[dict], captured_at: datetime
) -> int:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]
    resources = []

    def generate_records() -> Iterator[bytes]:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(uuid4().hex),
            "WARC-Date": date,
        }
        record = warc.pack_record(
            {**headers, "Content-Type": "application/warc-fields"},
            b"software: nightloom\r\n",
        )
        yield record
        offset = len(record)
        for page in pages:
            url, (record, index_fields) = _escape_url(page["url"]), _build_page_record(
                page, date
            )
            location = {
                "filename": _WARC.rpartition("/")[2],
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                warc.format_index_line(
                    url, timestamp, {**index_fields, **location}
                ).encode()
            )
            page_entries.append({"url": url, "ts": date})
            offset += len(record)
            yield record

    def write_resource(path: str, chunks: Iterable[bytes]) -> None:
        digest = hashlib.sha256()
        with package.open(path, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        name = path.rpartition("/")[2]
        size = package.getinfo(path).file_size
        resources.append(
            {
                "name": name,
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
        )

    write_resource(_WARC, generate_records())
    write_resource(_INDEX, [b"".join(sorted(index_lines))])
    write_resource(
        _PAGES, ["".join(f"{json.dumps(entry)}\n" for entry in page_entries).encode()]
    )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_page_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index fields."""
    payload = page["payload"]
    original = page["original"]
    digest = f"sha1:{warc.payload_digest(page['payload'])}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["record"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": digest,
        warc.PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = _record_id(original["record"])
        headers["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record = warc.pack_record(
        headers, http_head.encode() + (b"" if original else payload)
    )
    return record, {
        "mime": "warc/revisit" if original else "text/html",
        "status": "200",
        "digest": digest,
    }


def _record_id(hex_id: str) -> str:
    return f"<{UUID(hex_id).urn}>"


def _escape_url(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    with storage.open_random_access(package) as file:
        try:
            yield file
        except ValueError as error:
            raise ValueError(f"{package}: {error}") from error


def _read_record_locations(packages: Batches) -> Iterator[pa.RecordBatch]:
    for package in map(itemgetter("package"), _iter_rows(packages)):
        with _open_package(package) as file:
            locations = (
                {"package": package, **location} for location in _indexed_ranges(file)
            )
            while batch_rows := list(islice(locations, 10_000)):
                yield pa.RecordBatch.from_pylist(batch_rows, _LOCATION_SCHEMA)


def _indexed_ranges(file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    archives = {
        member.name.removeprefix("archive/"): member
        for member in members
        if member.method == STORED
    }
    indexes = [
        member for member in members if _INDEX_PATH_PATTERN.fullmatch(member.name)
    ]
    if not indexes:
        raise ValueError("there is no index")
    for index in indexes:
        for url, name, offset, length in warc.parse_index_entries(
            index.chunks(file), index.name.endswith(".gz")
        ):
            archive = archives.get(name.removeprefix("archive/"))
            if (
                archive is None
                or not 0 <= offset <= offset + length <= archive.packed_size
            ):
                raise ValueError(
                    f"the index points to bytes of {name} that are missing or not stored as they are"
                )
            yield {"url": url, "offset": archive.offset + offset, "length": length}


def _fetch_records(locations: Batches) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for package, ranges in groupby(_iter_rows(locations), itemgetter("package")):
        with _open_package(package) as file:
            for location in ranges:
                record = warc.Record.parse(
                    storage.read_range(
                        file, location["offset"], location["length"]
                    ).to_pybytes()
                )
                rows.append(_record_to_row(record))
                if (
                    batch_bytes := batch_bytes + len(record.block) + 256
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: warc.Record) -> dict:
    get_header = record.headers.get
    payload = None if get_header("warc-type") == "revisit" else record.payload()
    page_id = get_header(warc.PAGE_ID_HEADER.lower())
    algorithm, _, digest = get_header("warc-payload-digest", "").partition(":")
    header_digest = digest if algorithm == "sha1" else None
    return {
        "page_id": int(page_id) if page_id else None,
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date"),
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "payload_digest": (
            header_digest if payload is None else warc.payload_digest(payload)
        ),
        "payload": payload,
    }
