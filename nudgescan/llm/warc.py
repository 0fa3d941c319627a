"""Read and write WARC archives, deduplicating identical payloads on write."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.llm.batches import BATCH_BYTES, map_partitions
from nudgescan.llm.warc_records import (
    CorruptRecordError,
    Record,
    format_record,
    gzip_member,
    read_records,
)
from nudgescan.operators.skew import LookupTable
from nudgescan.storage.files import join_path, list_data_names, publishing

# Below this size, storing the payload again costs about as much as a revisit record.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 * 2**20

_RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, "
    "page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary, error string"
)
_PLACEHOLDER_URL = "about:blank"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    ``page_id`` becomes a response record and the rest become revisit records referring to it. Rows
    tied on that id are all responses, and rows with a null id are never referenced. Null HTML is
    written as an empty payload and a null URL as ``about:blank``. Other columns are ignored. The
    writer rolls over to a new archive after the record that reaches ``archive_bytes``. The folder
    is published atomically on any file system.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    originals = (
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min("page_id").alias("first_id"),
            F.min_by("url", "page_id").alias("first_url"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
    )
    records = LookupTable.build(originals.drop("count"), "digest").attach(records)

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = map_partitions(
        records, partial(_members, date, archive_bytes), "archive int, member binary"
    )
    parent, separator, name = folder.rstrip("/").rpartition("/")
    with publishing(spark, parent + separator or ".", name) as staging:
        # The text writer preserves raw bytes and commits output safely when tasks are retried.
        lines = members.withColumn("member", F.col("member").cast("string"))
        lines.write.partitionBy("archive").text(
            staging.path, compression="none", lineSep="\0"
        )
        for partition_dir in list_data_names(spark, staging.path):
            for part_file in list_data_names(
                spark, join_path(staging.path, partition_dir)
            ):
                part_path = join_path(partition_dir, part_file)
                staging.rename_inside(
                    part_path, f"{part_path.removesuffix('.txt')}.warc.gz"
                )


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    payloads: bool = True,
    strict: bool = True,
    max_loaded_bytes: int = 2 * ARCHIVE_BYTES,
) -> DataFrame:
    """Read all ``*.warc.gz`` files under ``folder`` into one row per record, verifying digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records,
    whose ``payload`` is null. If ``payloads`` is false, ``payload`` is always null. A corrupt record
    fails the job if ``strict`` is true, and otherwise produces a row with ``error`` set.

    Spark loads files of up to ``max_loaded_bytes`` into memory. Larger files are streamed within
    the task, which requires a file system that Arrow can also open.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    is_small = F.col("length") <= max_loaded_bytes
    small_files = files.filter(is_small).select("path", "content")
    large_files = files.filter(~is_small).select("path")
    archives = small_files.unionByName(large_files, allowMissingColumns=True)
    return map_partitions(
        archives, partial(_parse_archives, payloads, strict), _RECORD_SCHEMA
    )


def _members(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Encode each row as a gzip member, minus the last byte, which the line separator restores."""
    bytes_written = 0
    for batch in batches:
        archive_ids, members = [], []
        for row in batch.to_pylist():
            member = gzip_member(_format_page_record(date, **row))
            # The last byte is the high byte of the uncompressed size, which is nonzero from 16 MiB
            # up. In that case append an empty member, which ends in zero and is skipped by readers.
            if member[-1]:
                member += gzip_member(b"")
            archive_ids.append(bytes_written // archive_bytes)
            members.append(member[:-1])
            bytes_written += len(member)
        yield {"archive": archive_ids, "member": members}


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
    first_url: str | None,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if first_id in (None, page_id):
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(date, first_id, first_url, digest),
        "WARC-Refers-To-Target-URI": _target_uri(first_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": first_id,
    }
    return format_record(headers | revisit_headers, http_headers)


def _record_id(date: str, page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, _VISIBLE_ASCII)


def _parse_archives(
    payloads: bool, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with _open_archive(path, content) as stream:
                for record in read_records(stream):
                    if strict and record.error:
                        raise CorruptRecordError(
                            f"{path} at byte {record.offset}: {record.error}"
                        )
                    rows.append(_record_to_row(path, record, payloads))
                    buffered_bytes += len(record.payload or b"") + len(path)
                    if buffered_bytes >= BATCH_BYTES:
                        yield _columns(rows)
                        rows, buffered_bytes = [], 0
    if rows:
        yield _columns(rows)


def _open_archive(path: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    file_system, location = pyarrow.fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return file_system.open_input_stream(location, compression=None)


def _record_to_row(path: str, record: Record, payloads: bool) -> dict:
    headers, payload = record.headers, record.payload
    content_length = _parse_int(record.http_headers.get("content-length"))
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": payload if payloads else None,
        "error": record.error,
    }


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}
