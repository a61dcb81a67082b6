"""Decode binary GTFS-Realtime messages on the executors in Arrow batches.

Parsing uses the ``protobuf`` runtime because Spark's ``from_protobuf`` requires a jar that PySpark
does not ship.
"""

import json
import math
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from timepoint import schemas
from timepoint.config import FEEDS
from timepoint.sources.feed_format import build_descriptor_set

# Decoded messages are much larger than their payloads, so limit how many a task holds in memory.
_MESSAGES_PER_BATCH = 128

Parser = Callable[[bytes], dict | None]


def _validate_utf8(value: str | bytes) -> str:
    """Return ``value`` as a string, raising on invalid UTF-8 (the only case where protobuf returns bytes)."""
    return value if isinstance(value, str) else value.decode()


def _make_field_converter(field, as_json: bool) -> Callable:
    """Return a function that converts one value of ``field`` to its JSON form or its snapshot schema type."""
    if field.message_type:
        return _make_message_reader(as_json)
    if field.enum_type:
        return {value.number: value.name for value in field.enum_type.values}.get
    if field.name == "direction_id" and not as_json:
        return lambda number: number if number < 2**31 else None
    if field.cpp_type in (field.CPPTYPE_FLOAT, field.CPPTYPE_DOUBLE):
        return lambda number: (
            json.dumps(number) if as_json and not math.isfinite(number) else number
        )
    if field.cpp_type in (field.CPPTYPE_INT64, field.CPPTYPE_UINT64):
        return str
    return {
        field.TYPE_STRING: _validate_utf8,
        field.TYPE_BYTES: bytes.hex,
        field.TYPE_BOOL: bool,
    }.get(field.type, int)


def _make_message_reader(as_json: bool) -> Callable[..., dict]:
    """Return a function that converts a message to a dict of its populated fields."""
    converters = {}

    def cache_converter(field) -> tuple:
        convert = _make_field_converter(field, as_json)
        converters[field] = field.name, (
            (lambda values: list(map(convert, values)))
            if field.is_repeated
            else convert
        )
        return converters[field]

    def read_message(message) -> dict:
        document = {}
        for field, value in message.ListFields():
            name, convert = converters.get(field) or cache_converter(field)
            document[name] = convert(value)
        return document

    return read_message


def _make_parser(descriptors: bytes, as_json: bool) -> Parser:
    """Return a function that parses a payload into a document, or None if the payload is malformed."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError

    protos = descriptor_pb2.FileDescriptorSet.FromString(descriptors).file
    classes = message_factory.GetMessages(protos, descriptor_pool.DescriptorPool())
    message_class = classes["transit_realtime.FeedMessage"]
    read_message = _make_message_reader(as_json)

    def parse(payload: bytes) -> dict | None:
        try:
            return read_message(message_class.FromString(payload))
        except (DecodeError, UnicodeError):
            return None

    return parse


def _build_snapshot_descriptors() -> bytes:
    """Build a descriptor set of the snapshot schema's fields. Only these determine whether a message is decodable."""
    return build_descriptor_set(schemas.leaf_paths(schemas.document_schema(*FEEDS)))


def _decode_payloads(
    messages: DataFrame,
    parser_factory: Callable[[], Parser],
    row_schema: StructType,
    to_row: Callable[[dict], dict],
) -> DataFrame:
    passthrough_schema = messages.drop("payload").schema
    decoded_schema = schemas.extend_schema(
        row_schema, fault=schemas.STRING, rejected_payload=BinaryType()
    )
    column_names = passthrough_schema.names + decoded_schema.names
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode(payload: bytes | None, parse: Parser) -> dict:
        document = parse(payload) if payload else None
        if document and "header" in document:
            return to_row(document)
        error_reason = (
            "no_payload"
            if not payload
            else "malformed" if document is None else "no_header"
        )
        return {"fault": error_reason, "rejected_payload": payload}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = parser_factory()
        for batch in batches:
            for start in range(0, batch.num_rows, _MESSAGES_PER_BATCH):
                chunk = batch.slice(start, _MESSAGES_PER_BATCH)
                rows = [
                    decode(payload, parse) for payload in chunk["payload"].to_pylist()
                ]
                documents = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.RecordBatch.from_arrays(
                    chunk.drop_columns(["payload"]).columns + documents.columns,
                    column_names,
                )

    return messages.mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + decoded_schema.fields)
    )


def decode_messages(messages: DataFrame, *feeds: str) -> DataFrame:
    """Decode ``payload`` into ``header`` and ``entity`` columns, using the snapshot schema for ``feeds``.

    Messages that fail to decode are retained with ``fault`` and ``rejected_payload`` set.
    Missing fields are null instead of protobuf defaults, and undeclared field numbers are skipped.
    """
    descriptors = _build_snapshot_descriptors()
    return _decode_payloads(
        messages,
        lambda: _make_parser(descriptors, as_json=False),
        schemas.document_schema(*feeds),
        dict,
    )


def decode_messages_as_json(
    messages: DataFrame, descriptors: bytes | None = None
) -> DataFrame:
    """Like ``decode_messages``, but return a JSON ``document`` column with every field of the public spec.

    ``descriptors`` may be a descriptor set that includes a publisher's extensions. If a message reuses the
    additional field numbers for something else, decoding falls back to the snapshot schema's fields.
    """
    snapshot_descriptors = _build_snapshot_descriptors()
    full_descriptors = descriptors or build_descriptor_set()

    def create_parser() -> Parser:
        parse_full = _make_parser(full_descriptors, as_json=True)
        parse_fallback = _make_parser(snapshot_descriptors, as_json=True)
        return lambda payload: parse_full(payload) or parse_fallback(payload)

    def to_json_row(document: dict) -> dict:
        return {
            "document": json.dumps(document, ensure_ascii=False, separators=(",", ":"))
        }

    return _decode_payloads(
        messages, create_parser, schemas.struct(document=schemas.STRING), to_json_row
    )


def read_message_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<feed>/<source_id>/<run_timestamp>*.pb`` files into a DataFrame of messages."""
    feed, source_id, run_timestamp = (
        F.regexp_extract("path", r"/([^/]+)/(\d+)/(\d+)[^/]*\.pb$", group)
        for group in (1, 2, 3)
    )
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.pb"
    )
    return files_df.where(feed != "").select(
        F.xxhash64("path").alias("message_id"),
        feed.alias("feed"),
        source_id.cast("bigint").alias("source_id"),
        run_timestamp.cast("bigint").alias("run_timestamp"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("payload"),
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
