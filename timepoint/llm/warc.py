"""Read and write web archives (WARC 1.1) with deduplicated payloads.

Among pages with the same payload, the first is a ``response`` record and the rest are ``revisit``
records that refer to it. Only headers are shuffled by payload digest, to detect revisits on write
and to resolve them on read. By convention each record is a separate gzip member, so other tools
can seek to the offsets returned by ``write_archives``.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from timepoint.llm.batches import rows_to_batches
from timepoint.llm.shards import SHARD_BYTES, ShardWriter, create_output_dir, open_shard
from timepoint.operators.spreading import look_up
from timepoint.sources.scratch import materialize

# Smaller payloads take less space than the revisit headers that would replace them.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_COMPRESSION_LEVEL = 3

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) if url else "about:blank"


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", _COMPRESSION_LEVEL, mtime=0
    )


def _build_warcinfo_record(uri: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(uri, date),
        "WARC-Date": date,
    }
    block = b"software: timepoint\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        fields | {"Content-Type": "application/warc-fields"}, block
    )


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["payload_digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(
            original["page_id"], original["url"], digest, date
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return _serialize_record(fields, http_headers.encode() + (page["payload"] or b""))


def _find_duplicate_payloads(headers: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``payload_digest`` and ``original`` page of each page with a duplicate payload."""
    id_ranges = headers.groupBy("payload_digest").agg(
        F.min("page_id").alias("page_id"), F.max("page_id").alias("last")
    )
    original_keys = materialize(id_ranges.where(F.col("page_id") < F.col("last")))
    originals = headers.join(original_keys, ["payload_digest", "page_id"]).groupBy(
        "payload_digest"
    )
    joined = look_up(
        headers,
        originals.agg(F.min(F.struct("page_id", "url")).alias("original")),
        ["payload_digest"],
    )
    duplicates = joined.where(F.col("page_id") > F.col("original.page_id"))
    return duplicates.select("page_id", "payload_digest", "original").distinct()


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir`` and return the record index.

    Among identical payloads of at least ``min_revisit_bytes``, the lowest id is the response. Null HTML is
    treated as empty. A missing URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Duplicate rows produce duplicate records. A row with a null id is always a response.
    """
    uri = create_output_dir(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    with_size = pages.select(
        "page_id", "url", payload.alias("payload"), F.length(payload).alias("size")
    )
    with_digest = with_size.withColumn("payload_digest", F.sha2("payload", 256))
    headers = (
        with_digest.where(F.col("size") >= min_revisit_bytes)
        .dropna(subset="page_id")
        .drop("payload", "size")
    )
    with_original = look_up(
        with_digest,
        _find_duplicate_payloads(materialize(headers)),
        ["page_id", "payload_digest"],
        "left",
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        with ShardWriter(
            uri,
            ".warc.gz",
            lambda name: _build_warcinfo_record(f"{uri}/{name}", date),
            archive_bytes,
        ) as writer:
            for batch in batches:
                for offset in range(0, len(batch), 256):
                    for page in batch.slice(offset, 256).to_pylist():
                        record = _build_page_record(page, date)
                        yield dict(
                            zip(
                                _INDEX_SCHEMA.names,
                                (page["page_id"], *writer.append(record), len(record)),
                            )
                        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(write_records(batches), _INDEX_SCHEMA, "archive")

    deduplicated = with_original.withColumn(
        "payload", F.when(F.col("original").isNull(), F.col("payload"))
    )
    sorted_pages = deduplicated.sortWithinPartitions("page_id", "payload_digest", "url")
    return materialize(
        sorted_pages.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def _parse_records(
    stream: BinaryIO, archive_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, with lowercased names, and its content block."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{archive_name} has something other than a WARC record")
        fields = {}
        while header := stream.readline().strip():
            field, _, value = header.decode(errors="replace").partition(":")
            fields[field.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"{archive_name} is cut off")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    payload = (
        block.partition(b"\r\n\r\n")[2] if fields["warc-type"] == "response" else None
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    can_verify_digest = (
        payload is not None and algorithm == "sha256" and len(digest) == 64
    )
    if can_verify_digest and hashlib.sha256(payload).hexdigest() != digest.lower():
        raise ValueError(
            f"The payload of record {fields.get('warc-record-id')} does not match its digest"
        )
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "payload_digest": digest or None,
        "payload": payload,
    }


def _iter_page_records(uri: str) -> Iterator[dict]:
    with open_shard(uri) as file, gzip.open(file) as stream:
        for fields, block in _parse_records(stream, uri):
            if fields.get("warc-type") in ("response", "revisit"):
                yield _record_to_row(fields, block)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records of all ``.warc.gz`` files in a directory. Each file is streamed by one task.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``payload_digest`` and ``payload``,
    which is null for a revisit. A corrupt file fails the job rather than silently dropping records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file_path"].to_pylist())
        return rows_to_batches(
            (record for uri in uris for record in _iter_page_records(uri)),
            _RECORD_SCHEMA,
            "payload",
        )

    archive_paths = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz"
    ).select("_metadata.file_path")
    return archive_paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of all records, with the full ``payload_bytes`` and the page each revisit ``refers_to``.

    Revisits are joined to responses on payload digest, across archives. Both columns are null for an unmatched revisit.
    """
    headers = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = headers.where(~is_revisit)
    originals = responses.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = look_up(
        headers.where(is_revisit).drop("payload_bytes"),
        originals,
        ["payload_digest"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and binary ``html`` for all records, matching the input of ``write_archives``.

    Rewriting the restored pages of several crawls merges them into archives deduplicated by payload.
    """
    responses = records.where(F.col("record_type") == "response")
    revisits = materialize(
        records.where(F.col("record_type") == "revisit").drop("payload")
    )
    referenced_responses = look_up(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "left_semi",
    )
    payloads = referenced_responses.groupBy("payload_digest").agg(
        F.first("payload").alias("payload")
    )
    restored_revisits = look_up(revisits, payloads, ["payload_digest"], "left")
    return responses.unionByName(restored_revisits).select(
        "page_id", "url", F.col("payload").alias("html")
    )
