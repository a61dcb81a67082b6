"""Tests for running named queries directly on raw collector and publisher files, with no load step."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY_MIDNIGHT,
    write_text_file,
    write_snapshot_file,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.messy import SCHEDULE_VERSIONS, generate_messy_tables
from timepoint import cli
from timepoint.config import TRIP_UPDATES
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.nightly import read_all_scores, run_nightly
from timepoint.plans import examples, ingest, reports, serving, timetables
from timepoint.plans.network_data import NetworkData
from timepoint.plans.sql import build_statement
from timepoint.sources.inputs import InputTables
from timepoint.sources.schedule import write_schedule_table
from timepoint.sources.snapshots import write_snapshots
from timepoint.streaming.boards import stream_stop_boards


@pytest.fixture(scope="module")
def messy_files(spark, messy_dir, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("collected")
    tables = generate_messy_tables()
    for poll in tables["trip_snapshots"] + tables["vehicle_snapshots"]:
        write_snapshot_file(root, poll)
    for table_name in ("stop_times", "trips", "calendar", "stops"):
        df = InputTables(spark, messy_dir).read(table_name)
        for version in SCHEDULE_VERSIONS:
            write_schedule_table(
                df.filter(df.schedule_version == version),
                f"{root}/static",
                version,
                table_name,
            )
    return root


@pytest.fixture
def root(tmp_path) -> Path:
    write_snapshot_file(
        tmp_path,
        make_snapshot(
            make_trip_entity(
                make_stop_update(stop_id="01"), make_stop_update(stop_id="1")
            )
        ),
    )
    write_text_file(
        tmp_path,
        "static/1/stop_times.txt",
        "trip_id,stop_sequence,arrival_time,stop_id\nT1,1,8:00:00,01\n",
    )
    write_text_file(
        tmp_path, "static/1/stops.txt", "stop_id,stop_name\n01,Old Cross\n1,Mill\n"
    )
    write_text_file(tmp_path, "static/1/trips.txt", "trip_id,service_id\n")
    write_text_file(tmp_path, "static/1/calendar.txt", "service_id\n")
    return tmp_path


@pytest.mark.parametrize(
    "name",
    [
        "stop_boards",
        "feed_health",
        "vehicle_tracks",
        "events_by_timetable_in_force",
        "incremental_route_scores",
        "stream_route_scores",
        "stream_feed_outages",
    ],
)
def test_raw_files_give_same_results_as_tables(spark, messy_files, messy_sql, name):
    query = getattr(examples, name, cli.get_named_queries()[name])
    assert_matches_sql(query(spark, messy_files), messy_sql, build_statement(name))


def test_lookups_serve_published_scores_without_reading_feed(spark, root):
    run_nightly(spark, root)
    write_snapshot_file(
        root,
        make_snapshot(
            make_trip_entity(make_stop_update(stop_id="01", delay=90)),
            polled=MONDAY_MIDNIGHT + 180,
        ),
    )
    matches_df = serving.search_stops(spark, root, texts=["cross"])
    assert collect_sorted_rows(matches_df, "stop_id") == [("01",)]
    assert all("/tables/stop_scores/" in path for path in matches_df.inputFiles())

    [board] = serving.stop_boards(spark, root, stop_id="01").collect()
    assert (
        [score.sample_size for score in board.reliability],
        [arrival.delay_sec for arrival in board.arrivals],
    ) == ([1], [90])
    assert collect_sorted_rows(
        serving.upcoming_arrivals(spark, root, stop_id="01"), "delay_label"
    ) == [("2 min late",)]
    assert serving.stop_boards(spark, root, stop_id="unknown").isEmpty()


def test_incoming_files_backfill_nightly_tables(spark, root):
    run_nightly(spark, root, ["trip_updates", "stop_events"])
    redelivery_prefix = f"incoming/trip_updates/1/{MONDAY_MIDNIGHT}"
    write_snapshot_file(
        root,
        make_snapshot(make_trip_entity(make_stop_update(delay=70))),
        f"{redelivery_prefix}-2.json",
    )
    # Simulate an HTML error page delivered instead of a snapshot.
    write_text_file(root, f"{redelivery_prefix}-3.json", "<html>")
    validated_df = ingest.validate_landed_files(spark, root)
    assert collect_sorted_rows(validated_df, "status", "is_chosen") == [
        ("corrupt", False),
        ("ok", True),
    ]
    assert collect_sorted_rows(
        ingest.backfill_stop_events(spark, root, out_dir=root)
    ) == [("20240101", 2, 2, 1, 1, 70)]


def test_nightly_rebuild_preserves_corrected_and_late_arriving_polls(spark, root):
    late_poll_time = MONDAY_MIDNIGHT + 180
    write_snapshot_file(
        root,
        make_snapshot(make_trip_entity(make_stop_update(delay=60))),
        f"incoming/trip_updates/1/{MONDAY_MIDNIGHT}-2.json",
    )
    write_snapshot_file(
        root,
        make_snapshot(
            make_trip_entity(make_stop_update(delay=180)), polled=late_poll_time
        ),
        f"incoming/trip_updates/1/{late_poll_time}.json",
    )
    for _ in range(2):
        run_nightly(spark, root)
        scores_df = read_all_scores(DataFolder(spark, root))
        assert collect_sorted_rows(
            scores_df, "subject_id", "sample_size", "avg_delay_minutes"
        ) == [("R1", 2, 2.0), ("S1", 2, 2.0)]
    backfill_df = ingest.backfill_stop_events(spark, root, out_dir=root)
    assert collect_sorted_rows(
        backfill_df, "events_before", "events_after", "delay_sum_after"
    ) == [(2, 2, 240)]


def test_streaming_boards_refresh_scores_after_nightly_run(spark, root):
    data = NetworkData(spark, root)
    morning = MONDAY_MIDNIGHT + 8 * 3600
    polls = data.snapshot_stream(TRIP_UPDATES)
    scores = data.followed_stop_scores()
    job = stream_stop_boards(
        polls, scores, str(root / "boards"), "1 second", clock=lambda: morning
    )

    def ingest_poll_and_read_scores(poll: dict) -> list[tuple]:
        write_snapshot_file(root, poll, "draft")
        (root / "draft").rename(root / poll["source_file"])
        for _ in range(2):
            job.queries[0].processAllAvailable()
        return collect_sorted_rows(
            job.read().filter("stop_id = '01'").select("score_1_to_5").distinct()
        )

    try:
        assert ingest_poll_and_read_scores(
            make_snapshot(
                make_trip_entity(*[make_stop_update(stop_id="01")] * 30),
                polled=morning - 180,
            )
        ) == [(None,)]
        run_nightly(spark, root)
        assert ingest_poll_and_read_scores(make_snapshot(polled=morning)) == [(4.5,)]
    finally:
        job.stop()


def test_malformed_files_are_skipped_and_latest_valid_poll_stays_live(spark, root):
    document = {"entity": [make_trip_entity(make_stop_update(), trip_id="sound")]}
    write_text_file(
        root,
        f"raw/trip_updates/1/{MONDAY_MIDNIGHT + 1}.json",
        json.dumps(document, indent=2),
    )
    # Simulate files that are truncated, empty, not JSON or have the wrong schema.
    for offset_seconds, body in enumerate(
        [json.dumps(document)[:-2], "", "<html>", '{"entity": {"id": "E"}}'] * 3, 2
    ):
        write_text_file(
            root, f"raw/trip_updates/1/{MONDAY_MIDNIGHT + offset_seconds}.json", body
        )
    assert collect_sorted_rows(serving.live_trip_updates(spark, root), "trip_id") == [
        ("sound",)
    ]
    assert collect_sorted_rows(
        reports.snapshot_inventory(spark, root), "entity_count"
    ) == [(1,), (1,)]


def test_live_views_read_only_latest_date_partition_per_source(spark, tmp_path):
    polls = [
        make_snapshot(make_trip_entity(trip_id=f"day {day}"), polled=day * 86400)
        for day in range(4)
    ]
    polls.append(
        make_snapshot(make_trip_entity(trip_id="retired"), polled=0, source_id=2)
    )
    tables = InputTables(spark, write_tables(tmp_path / "tables", trip_snapshots=polls))
    write_snapshots(tables.snapshots(TRIP_UPDATES), f"{tmp_path}/raw", TRIP_UPDATES)
    live_df = serving.live_trip_updates(spark, tmp_path)
    assert collect_sorted_rows(live_df, "trip_id") == [("day 3",), ("retired",)]
    scanned_partitions = {
        Path(path).parent.name for path in live_df.inputFiles() if "poll_date" in path
    }
    assert scanned_partitions == {"poll_date=1970-01-01", "poll_date=1970-01-04"}


def test_schedule_without_source_folders_defaults_to_source_id_zero(spark, root):
    stop_times_df = timetables.read_newest_schedule(spark, root)
    assert collect_sorted_rows(
        stop_times_df, "source_id", "arrival_seconds", "stop_name"
    ) == [(0, 28800, "Old Cross")]


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="neither trip_snapshots.parquet nor raw/"
    ):
        reports.feed_health(spark, tmp_path)
