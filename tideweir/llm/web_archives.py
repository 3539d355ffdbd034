"""Read WARC records from WACZ (ZIP) packages without extracting them.

A package contains uncompressed members under ``archive/`` and CDXJ indexes under ``indexes/``. Reading
takes two steps: `read_index` loads the indexes into a DataFrame of byte ranges, which can be filtered
as usual, and `read_records` fetches the remaining ranges. This allows parallel reads of a single package
and random access to individual pages.

Tasks open packages through PyArrow, which supports mounted file systems, HDFS and common object stores.
"""

from __future__ import annotations

import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from tideweir.functions.columns import to_schema
from tideweir.llm import zip_directory
from tideweir.llm.batches import iter_runs
from tideweir.llm.staging import join_summary
from tideweir.llm.warc_records import parse_record, payload_digest
from tideweir.session import get_shuffle_partitions

INDEX_SCHEMA = "package string, member string, offset long, length long, url string, timestamp string, problem string"
RECORD_SCHEMA = (
    "package string, offset long, record_id string, record_type string, url string, date string, page_id long, "
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary, problem string"
)

_ENTRIES_PER_BATCH = 10_000
# Byte ranges separated by at most this gap are coalesced into one request.
_GAP_BYTES = 64 << 10


def resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    scheme, separator, remainder = path.partition(":/")
    if not separator or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), (
            f"/{remainder.lstrip('/')}" if separator else path
        )
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(remainder, safe='/:@')}"
    )


def read_index(
    spark: SparkSession, directory: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Return one row per indexed record of the packages in ``directory``, with its ``offset`` in the package file.

    Corrupt packages, packages without an index and entries that cannot be range-read each produce a row
    with the reason in ``problem``. The result is empty if the directory contains no packages.
    """
    schema = to_arrow_schema(to_schema(INDEX_SCHEMA))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in _entries(path)
        )
        while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entry_batch, schema)

    packages_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return packages_df.select("path").mapInArrow(list_entries, INDEX_SCHEMA)


def _entries(package: str) -> Iterator[dict]:
    filesystem, path = resolve_path(package)
    with filesystem.open_input_file(path) as file:
        try:
            members = zip_directory.read_directory(file)
            archives = {
                posixpath.basename(member.name): (
                    member,
                    zip_directory.data_offset(file, member),
                )
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            }
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not indexes:
                raise ValueError("the package has no index")
            for index in indexes:
                for line in zip_directory.read_lines(file, index):
                    if line.strip() and not line.startswith(b"!"):
                        yield {"package": package, **_entry(line, archives)}
        except (ValueError, zlib.error) as error:
            yield {"package": package, "problem": str(error)}


def _entry(line: bytes, archives: dict[str, tuple[zip_directory.Member, int]]) -> dict:
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        fields = json.loads(json_block)
        member, member_offset = archives[posixpath.basename(fields["filename"])]
        offset = int(fields["offset"])
        length = int(fields["length"])
        url = str(fields["url"])
    except (ValueError, KeyError, TypeError):
        return {
            "problem": f"unusable index line: {line[:200].decode(errors='replace')}"
        }
    entry = {"member": member.name, "url": url, "timestamp": timestamp}
    if member.method != zip_directory.STORED:
        return entry | {
            "problem": "the member is compressed as a whole, so it cannot be read by range"
        }
    if not 0 <= offset < offset + length <= member.stored_bytes:
        return entry | {"problem": "the range lies outside its member"}
    return entry | {"offset": member_offset + offset, "length": length}


def read_records(index_df: DataFrame, span_bytes: int = 8 << 20) -> DataFrame:
    """Read the record for each row of ``index_df``, as returned by `read_index`.

    Only the index is shuffled, grouped so that records starting in the same ``span_bytes`` range of a package
    are read together. ``payload_digest`` is the base32 SHA-1 computed from the payload; revisit records have
    no payload and use their declared digest. ``problem`` is set for corrupt records and digest mismatches,
    and is carried over from rows of ``index_df`` that already had one.
    """
    schema = to_arrow_schema(to_schema(RECORD_SCHEMA))
    spans_df = index_df.select(
        "package",
        "offset",
        "length",
        "url",
        "problem",
        expr(f"`offset` div {span_bytes} AS span"),
    )
    # Set the partition count explicitly, or AQE would coalesce partitions by index size rather than record size.
    partitioned_df = spans_df.repartition(
        get_shuffle_partitions(index_df.sparkSession), "package", "span"
    )
    return partitioned_df.groupBy("package", "span").applyInArrow(
        lambda entries: pa.Table.from_pylist(list(_read_span(entries)), schema),
        RECORD_SCHEMA,
    )


def _read_span(entries: pa.Table) -> Iterator[dict]:
    if entries["offset"].null_count:
        yield from entries.to_pylist()
        return
    entries = entries.sort_by("offset")
    package = entries["package"][0].as_py()
    starts = entries["offset"].to_numpy()
    ends = starts + entries["length"].to_numpy()
    request_ids = np.cumsum(np.append(False, starts[1:] > ends[:-1] + _GAP_BYTES))
    filesystem, path = resolve_path(package)
    with filesystem.open_input_file(path) as file:
        for request_slice in iter_runs(request_ids):
            base_offset = int(starts[request_slice.start])
            data = zip_directory.read_range(
                file, base_offset, int(ends[request_slice].max()) - base_offset
            )
            for start, end in zip(
                starts[request_slice].tolist(), ends[request_slice].tolist()
            ):
                yield {
                    "package": package,
                    "offset": start,
                    **_describe(data[start - base_offset : end - base_offset]),
                }


def _describe(data: bytes) -> dict:
    try:
        headers, payload = parse_record(data)
    except (ValueError, zlib.error) as error:
        return {"problem": str(error)}
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": _parse_long(headers.get("warc-page-id", "")),
        "refers_to_record": headers.get("warc-refers-to"),
    }
    if record["record_type"] == "revisit":
        return record | {"payload_digest": declared_digest}
    digest = payload_digest(payload)
    problem = (
        None
        if declared_digest in (None, digest)
        else "the payload does not match its digest"
    )
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "problem": problem,
    }


def _parse_long(text: str) -> int | None:
    is_integer = text.removeprefix("-").isdecimal() and len(text) <= 20
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` and ``payload``, and add the original's page ID as ``refers_to``.

    Drop ``payload`` if it is not needed, and materialize ``records_df`` first because it is scanned twice.
    Revisits whose original is not in the input keep their nulls. An existing ``refers_to`` column is
    overwritten; all other columns are preserved regardless of name.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records_df.columns
    ]
    join_key, original_column = (
        f"{name}_{uuid.uuid4().hex}" for name in ("wanted", "original")
    )
    originals_df = (
        records_df.where(col("record_type") != "revisit")
        .groupBy(col("record_id").alias(join_key))
        .agg(F.min(struct("page_id", *payload_columns)).alias(original_column))
    )
    # Records without a reference join on their own ID to avoid skew on a null join key.
    keyed_df = records_df.withColumn(
        join_key, coalesce("refers_to_record", "record_id")
    )
    joined_df = join_summary(keyed_df, originals_df, join_key, "left")
    is_revisit = col("record_type") == "revisit"
    resolved_columns = {
        name: when(is_revisit, col(original_column)[name]).otherwise(col(name))
        for name in payload_columns
    }
    resolved_columns["refers_to"] = when(is_revisit, col(original_column)["page_id"])
    return joined_df.withColumns(resolved_columns).drop(join_key, original_column)
