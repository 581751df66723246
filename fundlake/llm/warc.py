"""Parse web archives (WARC, ISO 28500) into one row per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, captured_at string, profile string, "
    "refers_to string, stated_digest string, truncated string, http_status int, "
    "http_headers array<struct<name:string, value:string>>, payload_digest string, "
    "payload binary, error string"
)
# Maps output columns to the WARC header fields they are copied from.
_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_EMPTY_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 8 << 20


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the records in the binary ``content`` column from Spark's ``binaryFile`` source.

    Archives may be uncompressed or gzipped. Each row has the WARC fields, the ``http_status``, the
    ``http_headers`` in order with lowercased names, the raw ``payload``, and its SHA-1 as
    ``payload_digest``. Missing or unparseable values are null. A corrupt archive yields its
    readable records followed by a row with only ``error`` set. Null or empty content yields no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in record_batches for value in batch["content"]
        ):
            for record in _iter_records(content or b""):
                rows.append(record)
                buffered_bytes += 1024 + len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records = archives.select("content").mapInArrow(parse_batches, _RECORD_SCHEMA)
    return records.withColumn("captured_at", F.try_to_timestamp("captured_at"))


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    stream = gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("text outside a record")
    except (ValueError, EOFError, OSError, zlib.error) as exc:
        yield {"error": str(exc)}


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = dict(_parse_headers(b"".join(lines).decode(errors="replace")))
    if not re.fullmatch("[0-9]{1,10}", fields.get("content-length", "")):
        raise ValueError("record without a usable Content-Length")
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise EOFError("archive ends inside a record")

    record = {column: fields.get(name) for column, name in _WARC_HEADER_FIELDS.items()}
    if status := _STATUS_LINE_PATTERN.match(block):
        separator = _EMPTY_LINE_PATTERN.search(block)
        header_text = block[: separator.start()].decode("latin-1")
        block = block[separator.end() :]
        record["http_status"] = int(status[1])
        record["http_headers"] = _parse_headers(header_text.partition("\n")[2])
    digest = base64.b32encode(hashlib.sha1(block, usedforsecurity=False).digest())
    return record | {"payload": block, "payload_digest": f"sha1:{digest.decode()}"}


def _parse_headers(header_text: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(" ", header_text).split("\n")
    )
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in lines if colon
    ]
