"""Tests for decoding and landing protobuf feed messages.

Payloads are encoded by hand so that field numbers are verified too. The malformed payloads are synthetic.
"""

import json
import struct

from google.protobuf.descriptor_pb2 import FileDescriptorSet

from tests.builders import (
    MONDAY_MIDNIGHT,
    create_df,
    moment,
    write_text_file,
    write_snapshot_file,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import collect_sorted_rows
from timepoint import cli
from timepoint.config import TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.plans import ingest, scoring, streams
from timepoint.sources.feed_format import build_descriptor_set
from timepoint.sources.inputs import InputTables
from timepoint.sources.messages import decode_messages_as_json
from timepoint.sources.snapshots import read_snapshots, write_snapshots


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number: int, *parts) -> bytes:
    value = parts[0] if parts else b""
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    body = value.encode() if isinstance(value, str) else b"".join(parts)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(body)) + body


HEADER = field(1, field(1, "2.0"), field(3, 1000))
TRIP = field(
    1,
    field(1, "007"),
    field(3, "20240101"),
    field(4, 3),
    field(5, ""),
    field(6, 2**32 - 1),
)
FULL_UPDATE = field(
    2,
    field(1, 0),
    field(2, field(1, -(2**31)), field(2, 0)),
    field(3, field(2, -7)),
    field(4, "S"),
    field(5, 1),
)
TRIP_MESSAGE = (
    HEADER
    + field(2, field(1, "bare"))
    + field(2, field(3, TRIP, FULL_UPDATE, field(2), field(99, "x")))
)
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"Service unavailable",
    TRIP_MESSAGE[:-3],
    TRIP_MESSAGE[len(HEADER) :],
]


def make_message(
    message_id, payload, feed=TRIP_UPDATES, polled=MONDAY_MIDNIGHT, received=0
) -> dict:
    return {
        "message_id": message_id,
        "feed": feed,
        "source_id": 1,
        "run_timestamp": polled,
        "received_at": moment(polled + received),
        "payload": payload,
    }


def test_trip_messages_preserve_zeros_and_leave_missing_fields_null(spark, tmp_path):
    messages = [
        make_message(i, payload)
        for i, payload in enumerate([TRIP_MESSAGE, *MALFORMED_PAYLOADS])
    ]
    entity_fields = (1000, None, "007", "", "20240101")
    assert collect_sorted_rows(
        ingest.decode_trip_messages(
            spark, write_tables(tmp_path, feed_messages=messages)
        )
    ) == [
        (0, 2, 1, *entity_fields, 0, "S", -(2**31), 0, None, -7, "SKIPPED"),
        (0, 2, 2, *entity_fields, *[None] * 7),
    ]


def test_drops_message_with_invalid_utf8(spark, tmp_path):
    payload = TRIP_MESSAGE + field(2, field(1, b"\xff"))
    assert ingest.decode_trip_messages(
        spark, write_tables(tmp_path, feed_messages=[make_message(1, payload)])
    ).isEmpty()


def test_vehicle_messages_preserve_float32_values(spark, tmp_path):
    position = field(2, field(1, 53.35), field(2, -6.25), field(5, 0.0))
    vehicle = field(
        2,
        field(1, "V"),
        field(4, TRIP, position, field(5, 2**63), field(8, field(1, "01"))),
    )
    payload = field(1, field(3, 2**64 - 1)) + field(2) + vehicle + field(2, field(4))
    data_dir = write_tables(
        tmp_path,
        feed_messages=[
            make_message(1, payload, VEHICLE_POSITIONS),
            make_message(2, payload),
        ],
    )
    [latitude] = struct.unpack("<f", struct.pack("<f", 53.35))
    assert collect_sorted_rows(ingest.decode_vehicle_messages(spark, data_dir)) == [
        (1, 2, None, "V", "01", "007", "", latitude, -6.25, None, 0.0, None),
        (1, 3, *[None] * 10),
    ]


def test_lands_latest_decodable_attempt_and_overwrites_on_rerun(spark, tmp_path):
    failed_poll_time = MONDAY_MIDNIGHT + 180
    out_dir = tmp_path / "out"
    messages = [
        make_message(3, HEADER),
        make_message(1, HEADER, received=5),
        make_message(2, TRIP_MESSAGE, received=5),
        make_message(4, MALFORMED_PAYLOADS[3], received=9),
        make_message(5, HEADER, polled=failed_poll_time + 180),
        make_message(6, TRIP_MESSAGE, feed="../alerts"),
        *(
            make_message(10 + i, payload, polled=failed_poll_time)
            for i, payload in enumerate(MALFORMED_PAYLOADS)
        ),
    ]
    first_dir = write_tables(tmp_path / "first", feed_messages=messages)
    assert collect_sorted_rows(
        ingest.land_feed_snapshots(spark, first_dir, out_dir=out_dir)
    ) == [
        ("../alerts", 1, MONDAY_MIDNIGHT, 1, 0, 6, 1000, 2, 2),
        (TRIP_UPDATES, 1, MONDAY_MIDNIGHT, 4, 1, 2, 1000, 2, 2),
        (TRIP_UPDATES, 1, failed_poll_time, 5, 5, None, None, None, None),
        (TRIP_UPDATES, 1, failed_poll_time + 180, 1, 0, 5, 1000, 0, 0),
    ]
    snapshot = json.loads(
        (out_dir / f"raw/trip_updates/1/{MONDAY_MIDNIGHT}.json").read_text()
    )
    assert snapshot["header"] == {"gtfs_realtime_version": "2.0", "timestamp": "1000"}
    assert snapshot["entity"][0] == {"id": "bare"}
    assert (
        snapshot["entity"][1]["trip_update"]["trip"]["schedule_relationship"]
        == "CANCELED"
    )
    quarantine_df = spark.read.parquet(str(out_dir / "quarantine/messages"))
    assert collect_sorted_rows(
        quarantine_df, "message_id", "fault", "rejected_payload"
    )[0] == (4, "malformed", MALFORMED_PAYLOADS[3])

    next_dir = write_tables(tmp_path / "next", feed_messages=[make_message(20, HEADER)])
    ingest.land_feed_snapshots(spark, next_dir, out_dir=out_dir)
    archive_df = read_snapshots(spark, str(out_dir / "raw"), TRIP_UPDATES)
    assert collect_sorted_rows(archive_df, "run_timestamp", "entity") == [
        (MONDAY_MIDNIGHT, None),
        (failed_poll_time + 180, None),
    ]


def test_cli_lands_fetched_files(spark, tmp_path):
    fetched_path = tmp_path / f"fetched/trip_updates/7/{MONDAY_MIDNIGHT}.pb"
    fetched_path.parent.mkdir(parents=True)
    fetched_path.write_bytes(TRIP_MESSAGE)
    cli.main(["land", str(tmp_path / "fetched"), str(tmp_path)])
    archive_df = read_snapshots(spark, str(tmp_path / "raw"), TRIP_UPDATES)
    assert collect_sorted_rows(archive_df, "source_file") == [
        (f"raw/trip_updates/7/{MONDAY_MIDNIGHT}.json",)
    ]


def test_decodes_custom_fields_with_publisher_descriptor_set(spark, tmp_path):
    descriptor_set = FileDescriptorSet.FromString(build_descriptor_set())
    [header] = (
        message_type
        for message_type in descriptor_set.file[0].message_type
        if message_type.name == "FeedHeader"
    )
    header.field.add(
        name="depot", number=1001, label="LABEL_OPTIONAL", type="TYPE_STRING"
    )
    messages_df = create_df(
        spark, "payload binary", [(field(1, field(1001, "north")),)]
    )
    assert collect_sorted_rows(decode_messages_as_json(messages_df), "document") == [
        ('{"header":{}}',)
    ]
    decoded_df = decode_messages_as_json(
        messages_df, descriptor_set.SerializeToString()
    )
    assert collect_sorted_rows(decoded_df, "document") == [
        ('{"header":{"depot":"north"}}',)
    ]


def test_all_standard_fields_are_landed_and_listed_in_inventory(spark, tmp_path):
    alert = field(
        5,
        field(6, 4),
        field(10, field(1, field(1, "Strike")), field(1, field(1, "Stailc"))),
    )
    duplicated_trip = field(
        3,
        field(1, field(4, 6)),
        field(2, field(2, field(3, 0))),
        field(3),
        field(4, 7),
        field(5, -1),
    )
    full_payload = (
        field(1, field(2, 0))
        + field(2, field(2, 0), alert)
        + field(2, field(2, 0), duplicated_trip)
    )
    conflicting_field_payload = HEADER + field(2, field(1, ""), field(5, "no alert"))
    messages = [
        make_message(1, full_payload),
        make_message(2, full_payload, polled=5),
        make_message(3, conflicting_field_payload, VEHICLE_POSITIONS),
        make_message(4, b"x"),
    ]
    inventory_df = ingest.feed_field_inventory(
        spark, write_tables(tmp_path, feed_messages=messages), out_dir=tmp_path
    )
    seen_twice = (2, 5, MONDAY_MIDNIGHT)
    seen_once = (1, MONDAY_MIDNIGHT, MONDAY_MIDNIGHT)
    assert collect_sorted_rows(inventory_df.drop("source_id")) == [
        (TRIP_UPDATES, "entity.alert.cause", False, 2, 1, *seen_twice),
        (
            TRIP_UPDATES,
            "entity.alert.header_text.translation.text",
            False,
            4,
            2,
            *seen_twice,
        ),
        (TRIP_UPDATES, "entity.is_deleted", False, 4, 1, *seen_twice),
        (TRIP_UPDATES, "entity.trip_update.delay", False, 2, 1, *seen_twice),
        (
            TRIP_UPDATES,
            "entity.trip_update.stop_time_update.arrival.uncertainty",
            False,
            2,
            1,
            *seen_twice,
        ),
        (TRIP_UPDATES, "entity.trip_update.timestamp", False, 2, 1, *seen_twice),
        (
            TRIP_UPDATES,
            "entity.trip_update.trip.schedule_relationship",
            True,
            2,
            1,
            *seen_twice,
        ),
        (TRIP_UPDATES, "header.incrementality", False, 2, 1, *seen_twice),
        (VEHICLE_POSITIONS, "entity.id", True, 1, 1, *seen_once),
        (VEHICLE_POSITIONS, "header.gtfs_realtime_version", True, 1, 1, *seen_once),
        (VEHICLE_POSITIONS, "header.timestamp", True, 1, 1, *seen_once),
    ]
    alert_entity, trip_entity = json.loads(
        (tmp_path / "raw/trip_updates/1/5.json").read_text()
    )["entity"]
    assert (alert_entity["is_deleted"], alert_entity["alert"]["cause"]) == (
        False,
        "STRIKE",
    )
    assert (
        trip_entity["trip_update"]["trip"],
        trip_entity["trip_update"]["timestamp"],
    ) == ({"schedule_relationship": "DUPLICATED"}, "7")


def test_streaming_matches_batch_for_landed_collected_and_archived_snapshots(
    spark, tmp_path
):
    def land_and_score(batch_name: str, delay: int) -> list[tuple]:
        trip_update = field(
            3,
            field(1, field(1, "T1"), field(5, "R1")),
            field(2, field(2, field(1, delay))),
        )
        fetched_dir = write_tables(
            tmp_path / batch_name,
            feed_messages=[make_message(1, HEADER + field(2, trip_update))],
        )
        ingest.land_feed_snapshots(spark, fetched_dir, out_dir=tmp_path)
        streamed_rows = collect_sorted_rows(
            streams.stream_route_scores(spark, tmp_path, out_dir=tmp_path)
        )
        assert streamed_rows == collect_sorted_rows(
            scoring.route_scores(spark, tmp_path).drop("last_updated")
        )
        return [(row[5], row[-1]) for row in streamed_rows]

    write_text_file(tmp_path, "static/1/stop_times.txt", "trip_id\n")
    assert land_and_score("first", 60) == [(1.0, 1)]
    write_snapshot_file(
        tmp_path, make_snapshot(make_trip_entity(make_stop_update()), polled=7)
    )
    assert land_and_score("repeated", 60) == [(0.5, 2)]
    assert len(list(tmp_path.glob("streams/*"))) == 1
    assert land_and_score("corrected", 180) == [(1.5, 2)]
    history_dir = write_tables(
        tmp_path / "history",
        trip_snapshots=[
            make_snapshot(make_trip_entity(make_stop_update()), polled=n)
            for n in (6, 7)
        ],
    )
    write_snapshots(
        InputTables(spark, history_dir).snapshots(TRIP_UPDATES),
        f"{tmp_path}/raw",
        TRIP_UPDATES,
    )
    assert land_and_score("with history", 180) == [(1.0, 3)]
