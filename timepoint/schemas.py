"""Explicit schemas for the GTFS-Realtime feeds and the GTFS timetable.

Schema inference is never used: it costs a pass over the data, turns the id ``007`` into 7, and drops
any field that happens to be absent from the input files. Epoch timestamps in the feeds are strings,
as in the Protocol Buffers JSON encoding.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from timepoint.config import TRIP_UPDATES, VEHICLE_POSITIONS

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + struct(**fields).fields)


def _prune_type(
    data_type: DataType, leaf_names: Collection[str], path: str
) -> DataType | None:
    if isinstance(data_type, ArrayType):
        element_type = _prune_type(data_type.elementType, leaf_names, path)
        return element_type and ArrayType(element_type)
    if isinstance(data_type, StructType):
        pruned_types = {
            field.name: _prune_type(field.dataType, leaf_names, f"{path}.{field.name}")
            for field in data_type
        }
        return (
            struct(
                **{
                    name: field_type
                    for name, field_type in pruned_types.items()
                    if field_type
                }
            )
            or None
        )
    is_selected = not path.startswith(".entity.") or any(
        path.endswith(f".{leaf}") for leaf in leaf_names
    )
    return data_type if is_selected else None


def prune_snapshot_schema(
    schema: StructType, fields: Collection[str] | None
) -> StructType:
    """Prune a snapshot schema's entities to ``fields``, each given as ``field`` or ``parent.field``.

    Spark does not prune multiple nested fields through ``explode``, so a scan skips unused fields only
    if the read schema omits them. Pass None to keep all fields.
    """
    return schema if fields is None else _prune_type(schema, fields, "")


def leaf_paths(data_type: DataType, path: str = "") -> list[str]:
    """Return the dotted paths of all leaf fields in a schema, without array indices."""
    if isinstance(data_type, ArrayType):
        return leaf_paths(data_type.elementType, path)
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in leaf_paths(field.dataType, f"{path}.{field.name}")
        ]
    return [path.removeprefix(".")]


HEADER = struct(gtfs_realtime_version=STRING, timestamp=STRING)
TRIP = struct(
    trip_id=STRING,
    route_id=STRING,
    start_date=STRING,
    start_time=STRING,
    direction_id=INT,
    schedule_relationship=STRING,
)
STOP_TIME_EVENT = struct(delay=INT, time=STRING)
STOP_UPDATE = struct(
    stop_sequence=LONG,
    stop_id=STRING,
    arrival=STOP_TIME_EVENT,
    departure=STOP_TIME_EVENT,
    schedule_relationship=STRING,
)
TRIP_UPDATE = struct(
    trip=TRIP, vehicle=struct(id=STRING), stop_time_update=ArrayType(STOP_UPDATE)
)
VEHICLE_POSITION = struct(
    trip=TRIP,
    vehicle=struct(id=STRING),
    position=struct(latitude=DOUBLE, longitude=DOUBLE, bearing=DOUBLE, speed=DOUBLE),
    timestamp=STRING,
)

PAYLOAD_FIELD = {TRIP_UPDATES: "trip_update", VEHICLE_POSITIONS: "vehicle"}
PAYLOAD_TYPE = {TRIP_UPDATES: TRIP_UPDATE, VEHICLE_POSITIONS: VEHICLE_POSITION}


def document_schema(*feeds: str) -> StructType:
    """Return the schema of a single poll response, with the payload fields of the given ``feeds``."""
    entity = struct(
        id=STRING, **{PAYLOAD_FIELD[feed]: PAYLOAD_TYPE[feed] for feed in feeds}
    )
    return struct(header=HEADER, entity=ArrayType(entity))


POLL_METADATA = struct(
    source_file=STRING, source_id=LONG, run_timestamp=LONG, landed_at=TIMESTAMP
)


def snapshot_schema(feed: str, doc_schema: StructType | None = None) -> StructType:
    """Return the poll metadata fields plus the document fields; ``doc_schema`` may extend the declared schema."""
    return StructType(
        POLL_METADATA.fields + (doc_schema or document_schema(feed)).fields
    )


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The GTFS files that are loaded, with the columns that have a declared type.
TIMETABLE = {
    "agency": struct(
        agency_id=STRING, agency_name=STRING, agency_url=STRING, agency_timezone=STRING
    ),
    "routes": struct(
        route_id=STRING,
        agency_id=STRING,
        route_short_name=STRING,
        route_long_name=STRING,
        route_type=INT,
    ),
    "stops": struct(stop_id=STRING, stop_name=STRING, stop_lat=DOUBLE, stop_lon=DOUBLE),
    "trips": struct(
        trip_id=STRING,
        route_id=STRING,
        service_id=STRING,
        direction_id=INT,
        trip_headsign=STRING,
    ),
    "stop_times": struct(
        trip_id=STRING,
        stop_sequence=INT,
        stop_id=STRING,
        arrival_time=STRING,
        departure_time=STRING,
    ),
    "calendar": struct(
        service_id=STRING,
        **dict.fromkeys(WEEKDAYS, INT),
        start_date=STRING,
        end_date=STRING,
    ),
    "calendar_dates": struct(service_id=STRING, date=STRING, exception_type=INT),
    "feed_info": struct(
        feed_publisher_name=STRING,
        feed_publisher_url=STRING,
        feed_lang=STRING,
        feed_version=STRING,
    ),
}

SNAPSHOT_TABLE = {
    TRIP_UPDATES: "trip_snapshots",
    VEHICLE_POSITIONS: "vehicle_snapshots",
}

INPUT_TABLES = {
    **{table: snapshot_schema(feed) for feed, table in SNAPSHOT_TABLE.items()},
    **{
        name: extend_schema(schema, schedule_version=LONG)
        for name, schema in TIMETABLE.items()
    },
    "landed_files": extend_schema(
        POLL_METADATA, delivery_id=LONG, feed=STRING, body=STRING
    ),
    "feed_messages": struct(
        message_id=LONG,
        feed=STRING,
        source_id=LONG,
        run_timestamp=LONG,
        received_at=TIMESTAMP,
        payload=BinaryType(),
    ),
    "schedule_files": struct(
        file_path=STRING,
        schedule_version=LONG,
        source_id=LONG,
        file_name=STRING,
        body=STRING,
    ),
}
