"""Tests for the nightly job on raw collector JSON and published timetable files."""

import csv
import json
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY,
    MONDAY_MIDNIGHT,
    create_df,
    write_text_file,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint import cli, schemas
from timepoint.config import TRIP_UPDATES
from timepoint.functions.feeds import entity_count
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.nightly import read_all_scores, run_nightly
from timepoint.sources.exports import export_scores_csv, read_scores_csv
from timepoint.sources.inputs import InputTables
from timepoint.sources.schedule import MissingTimetableError
from timepoint.sources.snapshots import (
    read_snapshots,
    stream_snapshots,
    write_snapshots,
)
from timepoint.streaming.feeds import stream_entities

SCORES = [
    ("route", "046", "sunday", "am_peak", 4.5, 100.0, 1.0, 0.0, 32),
    ("stop", "", "sunday", "am_peak", None, 100.0, 1.0, None, 1),
    ("stop", "01", "sunday", "am_peak", 4.5, 100.0, 1.0, 0.0, 30),
    ("stop", None, "sunday", "am_peak", None, 100.0, 1.0, None, 1),
]


def make_feed_json(*stop_ids) -> str:
    snapshot = make_snapshot(
        make_trip_entity(
            *(make_stop_update(1, 60, stop_id) for stop_id in stop_ids),
            trip_id="007",
            route_id="046",
        )
    )
    return json.dumps(
        {
            "header": snapshot["header"] | {"incrementality": "FULL_DATASET"},
            "entity": snapshot["entity"],
        }
    )


@pytest.fixture
def root(tmp_path) -> Path:
    write_text_file(
        tmp_path,
        f"raw/trip_updates/{MONDAY_MIDNIGHT}.json",
        make_feed_json(*["01"] * 30),
    )
    write_text_file(
        tmp_path,
        f"raw/trip_updates/5/{MONDAY_MIDNIGHT + 180}.json",
        make_feed_json("", None),
    )
    # Synthetic test data: a file truncated mid-write.
    write_text_file(
        tmp_path,
        f"raw/trip_updates/5/{MONDAY_MIDNIGHT + 360}.json",
        make_feed_json("01", "01")[:-1],
    )
    write_text_file(
        tmp_path,
        "static/999/stop_times.txt",
        "trip_id,stop_sequence,arrival_time\n007,1,20:00:00\n",
    )
    write_text_file(
        tmp_path,
        "static/1000/stop_times.txt",
        "\ufeffarrival_time,trip_id,stop_sequence\r\n8:00:00,007,1\r\n",
    )
    write_text_file(
        tmp_path, "static/1000/1/trips.txt", "service_id,trip_id\nweekdays,7\n"
    )
    write_text_file(
        tmp_path, "static/1000/2/trips.txt", "trip_id,service_id\n007,sundays\n"
    )
    write_text_file(
        tmp_path,
        "static/1000/calendar.txt",
        "service_id,saturday,sunday\nsundays,0,1\nweekdays,0,0\n",
    )
    write_text_file(
        tmp_path,
        "static/1000/stops.txt",
        'stop_id,stop_name,stop_lat\n01,"Mill, ""Old""",53.5\n',
    )
    return tmp_path


def test_nightly_run_writes_five_tables_and_two_exports(spark, root):
    assert collect_sorted_rows(run_nightly(spark, root)) == [
        ("route_scores", 1, 1),
        ("stop_events", 32, None),
        ("stop_scores", 3, 1),
        ("trip_updates", 2, None),
        ("vehicle_positions", 0, None),
    ]
    assert_rows_equal(read_all_scores(DataFolder(spark, root)), SCORES)
    quarantined_df = spark.read.parquet(str(root / "quarantine/trip_updates"))
    assert collect_sorted_rows(quarantined_df, "run_timestamp", "reason") == [
        (MONDAY_MIDNIGHT + 360, "corrupt")
    ]
    assert [path.name for path in root.glob("tables/stop_events/service_date=*")] == [
        f"service_date={MONDAY}"
    ]
    [_, export_path] = sorted(root.glob("exports/[!.]*"))
    assert export_path.name == "stop_scores.csv"
    rows_by_stop = {
        row["stop_id"]: row
        for row in csv.DictReader(export_path.read_text().splitlines())
    }
    assert (rows_by_stop["01"]["stop_name"], rows_by_stop["01"]["stop_lon"]) == (
        'Mill, "Old"',
        "",
    )


def test_reruns_and_replays_are_idempotent(spark, root, capsys):
    run_nightly(spark, root, ["trip_updates", "stop_events"])
    cli.main(["nightly", str(root)])
    assert "046" in capsys.readouterr().out
    write_text_file(
        root, f"raw/trip_updates/{MONDAY_MIDNIGHT + 900}.json", make_feed_json("01")
    )
    run_nightly(spark, root, ["stop_events", "route_scores"])
    assert_rows_equal(read_all_scores(DataFolder(spark, root)), SCORES)


def test_missing_inputs_raise_descriptive_errors(spark, root):
    with pytest.raises(MissingTimetableError):
        run_nightly(spark, root / "elsewhere")
    with pytest.raises(FileNotFoundError, match="stop_events is missing"):
        run_nightly(spark, root, ["stop_scores"])
    with pytest.raises(FileNotFoundError, match="no score export"):
        read_scores_csv(
            spark, str(root / "nothing.csv"), schemas.struct(day_type=schemas.STRING)
        )


def test_read_snapshots_parses_path_metadata_and_accepts_extended_schema(spark, root):
    extended_schema = schemas.struct(
        header=schemas.extend_schema(schemas.HEADER, incrementality=schemas.STRING)
    )
    snapshots_df = read_snapshots(
        spark, str(root / "raw"), TRIP_UPDATES, extended_schema
    )
    assert collect_sorted_rows(
        snapshots_df,
        "source_file",
        "source_id",
        "run_timestamp",
        "header.incrementality",
    )[:2] == [
        (
            f"raw/trip_updates/{MONDAY_MIDNIGHT}.json",
            0,
            MONDAY_MIDNIGHT,
            "FULL_DATASET",
        ),
        (
            f"raw/trip_updates/5/{MONDAY_MIDNIGHT + 180}.json",
            5,
            MONDAY_MIDNIGHT + 180,
            "FULL_DATASET",
        ),
    ]


def test_stream_picks_up_new_collector_files(spark, root):
    job = stream_entities(
        stream_snapshots(spark, str(root / "raw"), TRIP_UPDATES),
        str(root / "job"),
        "1 second",
    )
    try:
        job.queries[0].processAllAvailable()
        assert job.read().count() == 2
        write_text_file(root, "draft", make_feed_json("01"))
        (root / "draft").rename(
            root / f"raw/trip_updates/5/{MONDAY_MIDNIGHT + 540}.json"
        )
        for _ in range(2):
            job.queries[0].processAllAvailable()
        assert job.read().count() == 3
    finally:
        job.stop()


def test_export_overwrites_single_file_and_reader_skips_blank_lines(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "4"})
    for row_count in (20, 10):
        scores_df = create_df(
            spark,
            "day_type string, sample_size bigint",
            [("weekday", size) for size in range(row_count)],
        )
        export_scores_csv(scores_df.repartition(3), str(tmp_path / "scores.csv"))
    assert len((tmp_path / "scores.csv").read_text().splitlines()) == 11
    assert_rows_equal(
        read_scores_csv(spark, str(tmp_path / "scores.csv"), scores_df.schema),
        scores_df,
    )
    write_text_file(tmp_path, "edited.csv", "day_type,sample_size\n\nweekday,\n\n")
    assert collect_sorted_rows(
        read_scores_csv(spark, str(tmp_path / "edited.csv"), scores_df.schema)
    ) == [("weekday", None)]


def test_export_round_trips_special_characters(spark, tmp_path):
    values = [
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        '"',
        '\\"',
        "\\",
        "#",
        " ",
        "\ufeff",
        "null",
        "NaN",
        "day_type",
        "é" * 9000,
    ]
    scores_df = create_df(
        spark, "stop_id string, day_type string", [(value, value) for value in values]
    )
    export_scores_csv(scores_df, str(tmp_path / "export"))
    assert_rows_equal(
        read_scores_csv(spark, str(tmp_path / "export"), scores_df.schema), scores_df
    )


def test_read_snapshots_combines_collector_files_and_archive(spark, root):
    snapshots = [
        make_snapshot(source_id=5, polled=MONDAY_MIDNIGHT + seconds)
        for seconds in (180, 720)
    ]
    tables = InputTables(spark, write_tables(root / "tables", trip_snapshots=snapshots))
    write_snapshots(tables.snapshots(TRIP_UPDATES), str(root / "raw"), TRIP_UPDATES)
    combined_df = read_snapshots(spark, str(root / "raw"), TRIP_UPDATES).filter(
        "source_id = 5"
    )
    entity_counts_df = combined_df.select(
        combined_df.run_timestamp - MONDAY_MIDNIGHT, entity_count()
    )
    assert collect_sorted_rows(entity_counts_df) == [(180, 1), (720, 0)]


def test_combining_collector_files_does_not_shuffle_archive(
    spark, root, settings, capsys
):
    tables = InputTables(
        spark,
        write_tables(root / "tables", trip_snapshots=[make_snapshot(source_id=9)]),
    )
    write_snapshots(tables.snapshots(TRIP_UPDATES), str(root / "raw"), TRIP_UPDATES)
    settings({"spark.sql.autoBroadcastJoinThreshold": "20"})
    combined_df = read_snapshots(spark, str(root / "raw"), TRIP_UPDATES, by_date=True)
    combined_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("- Exchange "), plan.count("FileScan json")) == (1, 1)
    assert collect_sorted_rows(combined_df, "source_id") == [(0,), (5,), (9,)]


@pytest.mark.parametrize("names", [[], ["stop_times", "trips", "calendar"]], ids=len)
def test_incomplete_latest_timetable_fails_before_any_write(spark, root, names):
    (root / "static/1001").mkdir()
    for name in names:
        write_text_file(root, f"static/1001/{name}.txt", "trip_id\n")
    with pytest.raises(MissingTimetableError, match="1001, has no .*stops.txt"):
        run_nightly(spark, root)
    assert not (root / "tables").exists()
