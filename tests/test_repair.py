"""Tests for validating late-arriving deliveries and merging them into stored tables."""

import json
from collections import Counter

import pytest

from tests.builders import (
    MONDAY_MIDNIGHT,
    make_stop_time,
    make_delivery,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.messy import generate_messy_tables
from timepoint import schemas
from timepoint.config import TRIP_UPDATES
from timepoint.jobs.layout import DataFolder, from_stored_events, stored_entities
from timepoint.jobs.repair import merge_entities
from timepoint.plans import ingest, scoring
from timepoint.plans.network_data import NetworkData
from timepoint.sources.deliveries import parse_deliveries


def test_validation_assigns_statuses_and_quarantines_invalid_deliveries(
    spark, tmp_path
):
    # Synthetic test data: bodies that a lenient JSON parser would accept or misread.
    status_by_body = {
        ' {"entity": [null], "extra": 1}\n': "ok",
        '{"Entity": [{}]}': "empty",
        "{}": "empty",
        "{'entity': []}": "corrupt",
        "{} trailing": "corrupt",
        "{},{}": "corrupt",
        "[]": "corrupt",
        '"text"': "corrupt",
        '{"header": 5}': "corrupt",
        '{"entity": {"id": "E"}}': "corrupt",
        json.dumps(
            {"entity": [make_trip_entity(make_stop_update(delay="late"))]}
        ): "corrupt",
        json.dumps(
            {"entity": [make_trip_entity(make_stop_update(delay=2**31))]}
        ): "corrupt",
        "\t\n": "missing",
    }
    deliveries = [
        make_delivery(delivery_id, make_snapshot(), body=body)
        for delivery_id, body in enumerate(status_by_body)
    ]
    validated_df = ingest.validate_landed_files(
        spark, write_tables(tmp_path, landed_files=deliveries), out_dir=tmp_path
    )
    expected = [
        (delivery_id, status, delivery_id == 2)
        for delivery_id, status in enumerate(status_by_body.values())
    ]
    assert (
        collect_sorted_rows(validated_df, "delivery_id", "status", "is_chosen")
        == expected
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/deliveries")).select(
        "body", "reason"
    )
    assert_rows_equal(quarantined_df, list(status_by_body.items())[3:])


def test_extended_schema_preserves_extra_fields(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        landed_files=[make_delivery(1, make_snapshot(), body='{"note": "hello"}')],
    )
    extended_schema = schemas.extend_schema(
        schemas.document_schema(TRIP_UPDATES), note=schemas.STRING
    )
    parsed_df = parse_deliveries(
        NetworkData(spark, data_dir).read("landed_files"), TRIP_UPDATES, extended_schema
    )
    assert collect_sorted_rows(parsed_df, "status", "note") == [("empty", "hello")]


def poll(minute: int, *trip_ids: str, start_date="20240101") -> dict:
    entities = [
        make_trip_entity(
            make_stop_update(delay=10), trip_id=trip_id, start_date=start_date
        )
        for trip_id in trip_ids
    ]
    return make_snapshot(*entities, polled=MONDAY_MIDNIGHT + 60 * minute)


def test_merge_handles_out_of_order_duplicate_and_interrupted_loads(
    spark, tmp_path, crash
):
    older_deliveries = [
        make_delivery(1, poll(1, "stale")),
        make_delivery(2, poll(2, "stale")),
    ]
    newer_deliveries = [
        make_delivery(3, poll(1, "fixed")),
        make_delivery(4, poll(2)),
        make_delivery(5, poll(4, "new")),
    ]
    stored_snapshots = [poll(1, "a", "b"), poll(2, "c"), poll(3, "d")]
    deliveries = [
        *older_deliveries,
        *newer_deliveries,
        make_delivery(6, poll(3), body=""),
    ]
    data = NetworkData(
        spark,
        write_tables(
            tmp_path, trip_snapshots=stored_snapshots, landed_files=deliveries
        ),
    )
    folder = DataFolder(spark, tmp_path / "out")
    landed_df = data.read("landed_files")
    folder.entity_table(TRIP_UPDATES).overwrite(
        stored_entities(data.snapshots(TRIP_UPDATES))
    )

    with crash(after_writes=1):
        merge_entities(folder, landed_df.filter("delivery_id > 2"), TRIP_UPDATES)
    for load_filter in ["delivery_id > 2", "delivery_id <= 2", "true"]:
        merged_df = merge_entities(folder, landed_df.filter(load_filter), TRIP_UPDATES)
        assert collect_sorted_rows(
            merged_df, "trip_update.trip.trip_id", "delivery_id"
        ) == [("d", None), ("fixed", 3), ("new", 5)]


def test_backfill_rewrites_only_changed_partitions(spark, tmp_path, crash):
    dates = ["20240101", "20240102", None, ""]
    data_dir = write_tables(
        tmp_path,
        trip_snapshots=[
            poll(minute, "T1", start_date=date) for minute, date in enumerate(dates)
        ],
        landed_files=[
            make_delivery(1, poll(1, "T1", "T2", start_date="20240103")),
            make_delivery(2, poll(3)),
        ],
        stop_times=[make_stop_time()],
    )
    out_dir = tmp_path / "out"
    scoring.stop_events(spark, data_dir, out_dir=out_dir)
    table = DataFolder(spark, out_dir).event_table()
    original_files = table.read(["20240101"]).inputFiles()

    assert collect_sorted_rows(
        ingest.backfill_stop_events(spark, data_dir, out_dir=out_dir)
    ) == [
        ("", 1, 1, 0, 0, 0),
        ("20240101", 1, 0, 0, 1, 10),
        ("20240102", 1, 1, 0, 0, 0),
        ("20240103", 0, 0, 2, 2, 20),
        (None, 1, 0, 0, 1, 10),
    ]
    assert collect_sorted_rows(spark.read.parquet(table.path), "service_date") == [
        ("20240101",),
        *[("20240103",)] * 2,
        ("undated",),
    ]
    assert table.read(["20240101"]).inputFiles() == original_files

    backfilled_files = sorted(table.read().inputFiles())
    ingest.backfill_stop_events(spark, data_dir, out_dir=out_dir)
    assert sorted(table.read().inputFiles()) == backfilled_files

    expected = collect_sorted_rows(table.read())
    for writes in (1, 2):
        with crash(after_writes=writes):
            ingest.backfill_stop_events(
                spark, data_dir, out_dir=tmp_path / "interrupted"
            )
    ingest.backfill_stop_events(spark, data_dir, out_dir=tmp_path / "interrupted")
    assert (
        collect_sorted_rows(
            DataFolder(spark, tmp_path / "interrupted").event_table().read()
        )
        == expected
    )


@pytest.mark.parametrize(
    "names", [["latest"], ["latest", "7", "-3", "9" * 30]], ids=len
)
def test_merge_replaces_file_regardless_of_name_and_poll_time(spark, tmp_path, names):
    path_overrides = [
        {"source_file": f"raw/trip_updates/{name}.json"} for name in names
    ]
    data_dir = write_tables(
        tmp_path,
        trip_snapshots=[
            poll(0, "kept"),
            *(poll(1, "stale") | override for override in path_overrides),
        ],
        landed_files=[
            make_delivery(delivery_id, poll(9000, "fixed") | override)
            for delivery_id, override in enumerate(path_overrides)
        ],
    )
    assert collect_sorted_rows(
        ingest.merge_landed_entities(spark, data_dir), "trip_id"
    ) == [("fixed",)] * len(names) + [("kept",)]


def test_backfill_matches_full_rebuild_from_merged_snapshots(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_tables()
    chosen_ids = collect_sorted_rows(
        ingest.validate_landed_files(spark, messy_dir).filter("is_chosen"),
        "delivery_id",
    )
    snapshots_by_file = {row["source_file"]: row for row in tables["trip_snapshots"]}
    for row in tables["landed_files"]:
        if (row["delivery_id"],) in chosen_ids and row["feed"] == TRIP_UPDATES:
            snapshots_by_file[row["source_file"]] = row
    rebuilt_df = NetworkData(
        spark,
        write_tables(
            tmp_path, **tables | {"trip_snapshots": list(snapshots_by_file.values())}
        ),
    ).events()

    report = collect_sorted_rows(
        ingest.backfill_stop_events(spark, messy_dir, out_dir=tmp_path / "out")
    )
    stored_df = from_stored_events(
        DataFolder(spark, tmp_path / "out").event_table().read()
    )
    assert_rows_equal(stored_df.drop("source_file"), rebuilt_df)
    counts_by_date = Counter(
        date for (date,) in collect_sorted_rows(rebuilt_df, "service_date")
    )
    for date, before, removed, added, after, _ in report:
        assert after == before - removed + added == counts_by_date[date]
