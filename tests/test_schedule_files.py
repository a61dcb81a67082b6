"""Tests for loading CSV timetables, using Python's ``csv`` module as the reference."""

import csv
import io
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    write_text_file,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint import cli
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.timetables import get_schedule_table
from timepoint.plans import timetables
from timepoint.schemas import TIMETABLE
from timepoint.sources import schedule
from timepoint.sources.inputs import InputTables


def file(name: str, body: str | None, source_id=1, version=2) -> dict:
    path = f"static/{version}/{source_id}/{name}"
    return {
        "file_path": path,
        "schedule_version": version,
        "source_id": source_id,
        "file_name": name,
        "body": body,
    }


# Synthetic test data covering the ways publishers deviate from the format.
EDGE_CASE_FILES = [
    file(
        "stops.txt",
        '\ufeff\r\nstop_name,stop_id,stop_lat\r\n" Mill, ""Old"" ",007, 53.5 \r\n\r\n"",7,north\r\n',
    ),
    file(
        "stops.txt",
        'stop_id,stop_name,stop_id,Stop_Id,source_id\n007,"two\nlines",x,y,z,surplus\n007,Zoo\n,\n',
        2,
    ),
    file(
        "stops.txt",
        'stop_id,stop_name,a.b,\n1,5" pole,"""",\n \n2,"a"b,"$1\\"\n""\n3,last',
        3,
    ),
    file(
        "stop_times.txt",
        "stop_id,arrival_time,stop_sequence,trip_id\n007,25:00:00, 2 ,01\n7,soon,two,01\n7",
    ),
    file(
        "stop_times.txt",
        '"trip_id","stop_id","stop_sequence"\n"01","007","3000000000"\n' * 2,
        2,
    ),
    file("stop_times.txt", "trip_id\nold\n", 3, version=1),
    file("trips.txt", "trip_id,route_id"),
    file("routes.txt", ""),
    file("agency.txt", None),
    file("calendar.txt", "\n\r\n"),
    file("Stops.TXT", "stop_id\n1\n"),
    file("shapes.txt", "shape_id\n1\n"),
]


def expected_profile(files: list[dict]) -> list[tuple]:
    file_counts = Counter()
    row_counts = Counter()
    column_values = defaultdict(list)
    for schedule_file in files:
        records = [
            row
            for row in csv.reader(
                io.StringIO((schedule_file["body"] or "").removeprefix("\ufeff"))
            )
            if row
        ]
        if schedule_file["file_name"] not in schedule.TIMETABLE_FILES or not records:
            continue
        header, table_key = records[0], (
            schedule_file["schedule_version"],
            schedule_file["file_name"][:-4],
        )
        row_counts[table_key] += len(records) - 1
        for column in set(header) - {""}:
            index = header.index(column)
            file_counts[table_key, column] += 1
            column_values[table_key, column] += [
                row[index] for row in records[1:] if len(row) > index and row[index]
            ]
    return [
        (
            *table_key,
            column,
            count,
            row_counts[table_key],
            len(column_values[table_key, column]),
            len(set(column_values[table_key, column])),
        )
        for (table_key, column), count in file_counts.items()
    ]


def test_edge_case_profile_matches_reference(spark, tmp_path):
    data_dir = write_tables(tmp_path, schedule_files=EDGE_CASE_FILES)
    assert_rows_equal(
        timetables.load_schedule_versions(spark, data_dir),
        expected_profile(EDGE_CASE_FILES),
    )


def test_on_disk_profile_matches_reference(spark, tmp_path):
    for schedule_file in EDGE_CASE_FILES:
        write_text_file(
            tmp_path, schedule_file["file_path"], schedule_file["body"] or ""
        )
    assert_rows_equal(
        timetables.load_schedule_versions(spark, tmp_path),
        expected_profile(EDGE_CASE_FILES),
    )


def test_large_file_is_split_across_tasks(spark, tmp_path, settings):
    write_text_file(
        tmp_path,
        "static/1/stop_times.txt",
        "stop_id,trip_id\r\n" + "".join(f'"S,1",{n}\r\n' for n in range(5000)),
    )
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    records_df = schedule.read_schedule_records(spark, f"{tmp_path}/static")
    assert len(records_df.inputFiles()) > 5
    assert collect_sorted_rows(
        schedule.build_raw_table(records_df, "stop_times"), "stop_id", "trip_id"
    ) == sorted(("S,1", str(n)) for n in range(5000))


def test_rollover_scores_each_source_against_its_own_timetable_per_version(
    spark, tmp_path
):
    header = "trip_id,stop_sequence,arrival_time\n"
    files = [
        file("stop_times.txt", header + "T1,1,8:00:00\n", version=1),
        file("stop_times.txt", header + "T1, 1 ,8:00:00\n", 2, version=1),
        file("trips.txt", "trip_id,service_id\nT1,007\n", 2, version=1),
        file("calendar.txt", "service_id,saturday\n007,1\n7,0\n", 2, version=1),
        file("stop_times.txt", header + "T1,1,12:00:00\n" * 2, version=2),
        file("stop_times.txt", header + "T1,1,8:00:00\n", 2, version=2),
    ]
    snapshots = [
        make_snapshot(make_trip_entity(*[make_stop_update()] * 30)),
        make_snapshot(
            make_trip_entity(*[make_stop_update(delay=600)] * 30), source_id=2
        ),
    ]
    write_tables(tmp_path, schedule_files=files, trip_snapshots=snapshots)
    for _ in range(2):
        assert collect_sorted_rows(
            timetables.weekly_timetable_rollover(spark, tmp_path, out_dir=tmp_path)
        ) == [
            (1, "R1", "saturday", "am_peak", 30, 0.0, 1.0, None, None, None),
            (1, "R1", "weekday", "am_peak", 30, 100.0, 4.5, None, None, None),
            (2, "R1", "saturday", "am_peak", 0, None, None, 30, 1.0, None),
            (2, "R1", "weekday", "am_peak", 30, 0.0, 1.0, 30, 4.5, -3.5),
            (2, "R1", "weekday", "midday", 60, 100.0, 4.5, 0, None, None),
        ]
    assert "midday" in (tmp_path / "exports/route_scores.csv").read_text()


def test_sample_profile_matches_reference(spark, sample_dir):
    files = pq.read_table(f"{sample_dir}/schedule_files.parquet").to_pylist()
    assert_rows_equal(
        timetables.load_schedule_versions(spark, sample_dir), expected_profile(files)
    )


def test_latest_schedule_casts_types_and_joins_stop_names_per_source(spark, tmp_path):
    assert_rows_equal(
        timetables.read_newest_schedule(
            spark, write_tables(tmp_path, schedule_files=EDGE_CASE_FILES)
        ),
        [
            (1, "01", 2, "007", 90000, ' Mill, "Old" ', 53.5, None),
            (1, "01", None, "7", None, None, None, None),
            (1, None, None, "7", None, None, None, None),
            *[(2, "01", None, "007", None, "Zoo", None, None)] * 2,
            (2, "trip_id", None, "stop_id", None, None, None, None),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    stop_name = 'a "b", ' * 50_000
    files = [
        file(
            "stops.txt", 'stop_id,stop_name\n1,"' + stop_name.replace('"', '""') + '"\n'
        ),
        file("stop_times.txt", "stop_id\n1\n"),
    ]
    schedule_df = timetables.read_newest_schedule(
        spark, write_tables(tmp_path, schedule_files=files)
    )
    assert collect_sorted_rows(schedule_df, "stop_name") == [(stop_name,)]


@pytest.mark.parametrize(
    "query", [timetables.read_newest_schedule, timetables.weekly_timetable_rollover]
)
def test_missing_timetable_raises_error(spark, tmp_path, query):
    with pytest.raises(schedule.MissingTimetableError):
        query(spark, write_tables(tmp_path))


def test_reload_overwrites_only_that_version(spark, tmp_path):
    for version, name, body in [
        (1, "stops", "stop_id\nA"),
        (2, "stops", "stop_id\nB"),
        (2, "trips", "trip_id\nT"),
    ]:
        (tmp_path / f"static/{version}/9").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"static/{version}/9/{name}.txt").write_text(body)
    cli.main(["load-timetable", str(tmp_path), "--version", "1"])
    cli.main(["load-timetable", str(tmp_path)])
    corrected_dir = write_tables(
        tmp_path / "corrected", schedule_files=[file("stops.txt", "stop_id\nC")]
    )
    timetables.load_schedule_versions(spark, corrected_dir, out_dir=tmp_path)
    folder = DataFolder(spark, tmp_path)
    assert collect_sorted_rows(
        get_schedule_table(folder, "stops").read(), "schedule_version", "stop_id"
    ) == [(1, "A"), (2, "C")]
    assert get_schedule_table(folder, "trips").read().isEmpty()


@pytest.mark.parametrize("name", ["stops", "stop_times"])
def test_schedule_versions_round_trip_through_csv(spark, messy_dir, tmp_path, name):
    source_df = InputTables(spark, messy_dir).read(name)
    for (version,) in collect_sorted_rows(
        source_df.select("schedule_version").distinct()
    ):
        schedule.write_schedule_table(
            source_df.filter(source_df.schedule_version == version),
            str(tmp_path),
            version,
            name,
        )
    reloaded_df = schedule.read_schedule_versions(spark, str(tmp_path), name)
    assert_rows_equal(
        reloaded_df, source_df.select(*TIMETABLE[name].names, "schedule_version")
    )
