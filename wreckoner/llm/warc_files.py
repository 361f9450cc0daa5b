"""Read and write WARC 1.1 archives with one gzip member per record.

All I/O uses Spark's built-in writer and reader, so any Hadoop file system is supported and failed
or retried tasks leave no partial or duplicate output.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.runtime import register_module_by_value
from wreckoner.sources.storage import change_suffix

register_module_by_value(__name__)

RECORDS_PER_FILE = 20_000

# WARC format constants and the HTTP response header stored with every page.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_WRITE_COLUMNS = (
    "page_id",
    "url",
    "payload",
    "payload_bytes",
    "payload_digest",
    "original",
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    records: DataFrame, output_dir: str, date: datetime | None = None
) -> None:
    """Write the output of ``revisits.mark_revisits`` as ``*.warc.gz`` files in a new directory.

    Headers are regenerated for every record, using ``date`` (default: now) and a record ID derived
    from the date, page ID and digest. Whitespace and other unsafe URL characters are
    percent-encoded.
    """
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                members = [
                    _gzip_without_last_byte(_serialize_record(warc_date, **row))
                    for row in rows
                ]
                yield pa.record_batch(
                    [pa.array(members, pa.binary())], names=["member"]
                )

    members_df = records.select(*_WRITE_COLUMNS).mapInArrow(
        compress_records, "member binary"
    )
    writer = members_df.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        output_dir, "none", lineSep="\0"
    )
    change_suffix(records.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, input_dir: str, include_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from ``*.warc`` and ``*.warc.gz`` files in ``input_dir``.

    Response digests are computed from the payload. Revisit records use their declared digest and
    have a null payload and payload size. The payload column is omitted if ``include_payloads`` is
    false. A truncated record or a mismatch with the declared SHA-256 digest raises an error.
    """
    schema = (
        _RECORD_SCHEMA
        if include_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            content.as_buffer() for batch in batches for content in batch["content"]
        )
        for records in batched(
            (record for file in files for record in _parse_warc_file(file)), 512
        ):
            yield pa.RecordBatch.from_pylist(list(records), schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir)
        .select("content")
        .mapInArrow(parse_files, from_arrow_schema(schema))
    )


def _serialize_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    payload_bytes: int,
    payload_digest: str,
    original: dict | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {target_page_id} {payload_digest}').urn}>"

    block = _HTTP_HEADER_TEMPLATE % payload_bytes + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([_VERSION, *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=_URL_SAFE_CHARS)


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer's line separator restores.

    This is the most significant byte of the uncompressed size. It is nonzero for records of 16 MiB
    or more, so an empty gzip member is appended to provide the trailing zero.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _parse_warc_file(file: pa.Buffer) -> Iterator[dict]:
    stream = pa.BufferReader(file)
    is_gzip = file[:2].to_pybytes() == b"\x1f\x8b"
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=stream) if is_gzip else stream, 1 << 16
    )
    for headers, block in _iter_raw_records(stream):
        record_type = headers.get("warc-type")
        declared_digest = headers.get("warc-payload-digest", "")
        if record_type not in ("response", "revisit"):
            continue
        url = headers.get("warc-target-uri")
        page_id = headers.get("warc-page-id")
        record = {
            "page_id": int(page_id) if page_id else None,
            "url": None if url == _PLACEHOLDER_URL else url,
            "record_type": record_type,
            "payload_digest": declared_digest.removeprefix("sha256:"),
        }
        if record_type == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            digest = hashlib.sha256(payload).hexdigest()
            if (
                len(record["payload_digest"]) == len(digest)
                and record["payload_digest"] != digest
            ):
                raise ValueError(f"the payload of {url} does not match its digest")
            record |= {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": digest,
            }
        yield record


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"the record of {headers.get('warc-target-uri')} is cut short"
            )
        yield headers, block
