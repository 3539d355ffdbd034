"""Test that WACZ packages round-trip exactly through range reads, using synthetic pages and simulated corruption."""

import gzip
import io
import json
import zipfile
from datetime import UTC, datetime
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id
from tests.support.tables import column, rows_of
from tideweir.llm import zip_directory
from tideweir.llm.archive_writer import write_packages
from tideweir.llm.warc_records import format_record, parse_record, payload_digest
from tideweir.llm.web_archives import read_index, read_records, resolve_revisits

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


def round_trip(spark, folder, rows, **options):
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "digest": lit(2)}
    )
    assert sum(
        column(write_packages(pages, str(folder), NOON, **options), "records")
    ) == len(rows)
    return rows_of(
        resolve_revisits(read_records(read_index(spark, str(folder)), span_bytes=1_000))
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    sources = [*EDGE_CASE_TEXTS, "a\r\n\r\nWARC/1.1\r\n\r\n", *["<p>popular</p>"] * 12]
    urls = [
        None,
        "",
        "https://www.example.org/a b\r\nWARC-Type: forged",
        "http://example.org:80/é?q#top",
    ]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in enumerate(sources)]
    records = round_trip(spark, tmp_path / "with space%20", rows[::-1])
    payloads = [(html or "").encode() for html in sources]
    original_ids = [
        None if payloads.index(payload) == page_id else payloads.index(payload)
        for page_id, payload in enumerate(payloads)
    ]
    assert collect_by_id(records, "payload", "page_id") == payloads
    assert collect_by_id(records, "payload_bytes", "page_id") == [
        len(payload) for payload in payloads
    ]
    assert collect_by_id(records, "payload_digest", "page_id") == [
        payload_digest(payload) for payload in payloads
    ]
    assert collect_by_id(records, "refers_to", "page_id") == original_ids
    assert collect_by_id(records, "record_type", "page_id") == [
        "response" if original_id is None else "revisit" for original_id in original_ids
    ]
    assert set(column(records, "problem")) == {None}
    for package in (tmp_path / "with space%20").glob("*.wacz"):
        with zipfile.ZipFile(package) as zip_file:
            assert zip_file.testzip() is None
            assert gzip.decompress(zip_file.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_small_payloads_duplicate_rows_and_null_ids_are_written_as_responses(
    spark, tmp_path
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    records = round_trip(spark, tmp_path / "packages", rows, min_revisit_bytes=3)
    assert len(records) == 6
    assert {
        (row["page_id"], row["refers_to"])
        for row in records
        if row["record_type"] == "revisit"
    } == {(4, 3)}
    with pytest.raises(FileExistsError):
        round_trip(spark, tmp_path / "packages", rows)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path / "packages", []) == []


def build_external_package(payloads, compression=zipfile.ZIP_STORED):
    """Build a ZIP64 package with a comment, a gzipped index, one gzipped WARC and one uncompressed WARC."""
    buffer, lines = io.BytesIO(), ["!meta 0 {}"]
    with mock.patch.object(zipfile, "ZIP64_LIMIT", 10), zipfile.ZipFile(
        buffer, "w"
    ) as zip_file:
        zip_file.comment = (
            b"a comment with PK\x05\x06 and enough bytes after it to look like a record"
        )
        for name, payload, encode in zip(
            ("a.warc.gz", "ü.warc"), payloads, (bytes, gzip.decompress)
        ):
            headers = {
                "WARC-Type": "resource",
                "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            }
            record = encode(format_record(headers, payload))
            zip_file.writestr(f"archive/{name}", b"unindexed" + record, compression)
            entry = {
                "url": name,
                "filename": name,
                "offset": "9",
                "length": len(record),
            }
            lines.append(f"key 2024 {json.dumps(entry)}")
        zip_file.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(f"{line}\n".encode()) for line in lines),
        )
    return buffer.getvalue()


def test_zip64_directory_matches_standard_library():
    data = build_external_package([b"one", b"two"])
    assert b"PK\x06\x06" in data
    members = zip_directory.read_directory(pa.BufferReader(data))
    sanitized_data = data.replace(b"with PK\x05\x06", b"with ....")
    zip_infos = zipfile.ZipFile(io.BytesIO(sanitized_data)).infolist()
    assert members == [
        (info.filename, info.compress_type, info.header_offset, info.compress_size)
        for info in zip_infos
    ]


def test_reads_single_record_by_url(spark, tmp_path):
    (tmp_path / "foreign.wacz").write_bytes(build_external_package([b"one", b"two"]))
    index = read_index(spark, str(tmp_path))
    assert sorted(column(read_records(index), "payload")) == [b"one", b"two"]
    assert column(read_records(index.where("url = 'ü.warc'")), "payload") == [b"two"]


def test_corruption_is_reported_without_affecting_other_records(spark, tmp_path):
    valid_package = build_external_package([b"one", b"a payload"])
    packages = {
        "cut": valid_package[:-200],
        "altered": valid_package.replace(b"a payload", b"a PAYLOAD"),
        "deflated": build_external_package([b"one"], zipfile.ZIP_DEFLATED),
    }
    for name, data in packages.items():
        (tmp_path / f"{name}.wacz").write_bytes(data)
    assert sorted(
        map(str, column(read_records(read_index(spark, str(tmp_path))), "problem"))
    ) == [
        "None",
        "the member is compressed as a whole, so it cannot be read by range",
        "the payload does not match its digest",
        "there is no ZIP directory",
    ]


def test_resolve_revisits_preserves_extra_columns(spark):
    rows = [(1, "a", "response", None, 5), (2, "b", "revisit", "a", None)]
    schema = "page_id long, record_id string, record_type string, refers_to_record string, payload_bytes long"
    extra_cols = dict.fromkeys(["original", "original_record", "key_hash"], lit("mine"))
    resolved = resolve_revisits(
        spark.createDataFrame(rows, schema).withColumns(extra_cols)
    ).where("page_id = 2")
    assert resolved.select("refers_to", "payload_bytes", *extra_cols).collect() == [
        (1, 5, "mine", "mine", "mine")
    ]


@pytest.mark.parametrize(
    "body",
    [
        b"4\r\n<p>\r\r\nA;name=value\r\n\n0\r\nHello!\r\n0\r\nTrailer: x\r\n\r\n",
        b"<p>\r\n0\r\nHello!",
    ],
    ids=["framed", "already joined"],
)
def test_parse_record_decodes_chunked_transfer_encoding(body):
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    record = parse_record(
        format_record({"Content-Type": "application/http; msgtype=response"}, message)
    )
    assert record.payload == b"<p>\r\n0\r\nHello!"
