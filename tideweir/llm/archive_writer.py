"""Write pages as WARC records in WACZ (ZIP) packages, deduplicating identical payloads."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha1, struct, unhex

from tideweir.folders import Location
from tideweir.llm.batches import slices, sanitize_text
from tideweir.llm.staging import join_summary, staging
from tideweir.llm.warc_records import REVISIT_PROFILE, format_record, index_key
from tideweir.llm.web_archives import resolve_path

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_DESCRIPTION = "datapackage.json"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_OVERHEAD_BYTES = 512


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    package_bytes: int = 256 << 20,
) -> DataFrame:
    """Archive all ``pages`` in a new ``folder`` and return each ``package`` path with its ``records`` count.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the smallest ID is written as a
    response record and the rest as revisit records that refer to it. Null HTML becomes an empty payload, a
    missing URL is replaced with a ``urn:``, and a page with a null ID is always a response. Duplicate rows
    produce duplicate records, extra columns are ignored, and empty input produces no packages.

    Each task streams about ``package_bytes`` of pages to a temporary file and renames it on completion, so
    task retries do not create duplicate packages. Raises ``FileExistsError`` if ``folder`` already exists.
    """
    spark = pages.sparkSession
    location = Location(pages.sparkSession, folder)
    if location.exists():
        raise FileExistsError(f"{folder} exists already")
    payload = sanitize_text(html).cast("binary")
    rows = pages.select(
        col(id_column).cast("long"),
        col(url).cast("string"),
        payload,
        unhex(sha1(payload)),
    )
    rows = rows.toDF("id", "url", "payload", "digest").withColumn(
        "bytes", length("payload").cast("long")
    )
    destination = location.qualified()
    captured_at_utc = captured_at.astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (
            page
            for batch in batches
            for row_slice in slices(batch["payload"])
            for page in batch[row_slice].to_pylist()
        )
        if first_page := next(partition_pages, None):
            package_uri = (
                f"{destination}/part-{TaskContext.get().partitionId():06d}.wacz"
            )
            record_count = _write_package(
                package_uri, chain([first_page], partition_pages), captured_at_utc
            )
            yield pa.record_batch({"package": [package_uri], "records": [record_count]})

    with staging(spark, "archiving") as stage:
        metadata = stage(rows.drop("payload"))
        total_bytes = (
            metadata.agg(F.sum(col("bytes") + _RECORD_OVERHEAD_BYTES)).first()[0] or 0
        )
        partition_count = max(
            math.ceil(total_bytes / package_bytes),
            spark.sparkContext.defaultParallelism,
        )
        revisits = stage(
            _find_revisits(metadata.where(col("bytes") >= min_revisit_bytes))
        )
        # Repartition both sides by the join keys, one partition per package, so payloads are shuffled only once.
        partitioned_rows, partitioned_revisits = (
            df.repartition(partition_count, "id", "digest") for df in (rows, revisits)
        )
        records = partitioned_rows.join(
            partitioned_revisits.hint("merge"), ["id", "digest"], "left"
        )
        manifest_path = (location / "_manifest").path
        records.mapInArrow(
            write_partition, "package string, records long"
        ).write.parquet(manifest_path)
    return spark.read.schema("package string, records long").parquet(
        f"{manifest_path}/*.parquet"
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return pages that duplicate a payload, with the ID and URL of the original (the page with the smallest ID)."""
    pages = pages.dropna(subset="id")
    originals = pages.groupBy("digest").agg(
        F.min(struct("id", "url")).alias("original")
    )
    duplicates = join_summary(pages.select("id", "digest"), originals, "digest").where(
        col("id") != col("original.id")
    )
    return duplicates.select("id", "digest", "original").distinct()


def _write_package(
    package_uri: str, pages: Iterable[dict], captured_at: datetime
) -> int:
    filesystem, path = resolve_path(package_uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, offset, checksum = [], 0, hashlib.sha256()
    with filesystem.open_output_stream(
        temp_path, buffer_size=1 << 20
    ) as file, zipfile.ZipFile(file, "w") as zip_file:
        with zip_file.open(zipfile.ZipInfo(_ARCHIVE), "w", force_zip64=True) as archive:
            for page in pages:
                url, digest = (
                    _escape_url(page),
                    f"sha1:{base64.b32encode(page['digest']).decode()}",
                )
                record = _record(page, url, digest, date)
                archive.write(record)
                checksum.update(record)
                entry = {
                    "url": url,
                    "mime": "warc/revisit" if page["original"] else "text/html",
                    "digest": digest,
                }
                entry |= {
                    "status": 200,
                    "offset": offset,
                    "length": len(record),
                    "filename": "data.warc.gz",
                }
                index_lines.append(
                    f"{index_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                offset += len(record)
        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr(zipfile.ZipInfo(_INDEX), index, zipfile.ZIP_DEFLATED)
        resources = [
            {
                "name": member.rpartition("/")[2],
                "path": member,
                "bytes": size,
                "hash": f"sha256:{hasher.hexdigest()}",
            }
            for member, size, hasher in (
                (_ARCHIVE, offset, checksum),
                (_INDEX, len(index), hashlib.sha256(index)),
            )
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        zip_file.writestr(zipfile.ZipInfo(_DESCRIPTION), json.dumps(descriptor))
    filesystem.move(temp_path, path)
    return len(index_lines)


def _record(page: dict, url: str, digest: str, date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["id"], digest, date)
        headers["WARC-Refers-To-Target-URI"] = _escape_url(original)
        headers["WARC-Refers-To-Date"] = date
    return format_record(
        headers,
        _HTTP_HEADER.format(page["bytes"]).encode()
        + (b"" if original else page["payload"]),
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _escape_url(page: dict) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in the page URL for use in headers and indexes."""
    return (
        quote(page["url"], safe=string.punctuation)
        if page["url"]
        else f"urn:page:{page['id']}"
    )
