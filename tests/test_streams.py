"""Streams match their reference SQL regardless of arrival order, restarts and crashes."""

import random

import pytest

from tests.builders import (
    append_rows,
    make_stop_time,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.messy import generate_messy_tables
from timepoint.plans import examples, streams
from timepoint.plans.sql import build_statement

FEED_TABLES = ("trip_snapshots", "vehicle_snapshots")

# Maps each stream to the SQL statement that defines its expected final result.
STREAMS = {
    "stream_entities": "stream_entities",
    "stream_latest_snapshot": "stream_latest_snapshot",
    "stream_feed_outages": "stream_feed_outages",
    "stream_vehicle_map": "live_vehicle_map",
    "stream_stop_boards": "stream_stop_boards",
    "stream_route_scores": "stream_route_scores",
    "stream_stop_scores": "stream_stop_scores",
    "stream_stop_visits": "stop_visits",
    "stream_route_delay_windows": "stream_route_delay_windows",
    "stream_delay_alerts": "stream_delay_alerts",
    "stream_vehicle_delays": "stream_vehicle_delays",
}

# Number of writes after which a micro-batch is committed to the stream's state (1 if not listed).
LAST_STATE_WRITE = {
    "stream_stop_visits": 2,
    "stream_route_delay_windows": 2,
    "stream_delay_alerts": 2,
    "stream_vehicle_delays": 3,
}


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_after_out_of_order_input_and_crash(
    spark, messy_sql, tmp_path, crash, name
):
    tables = generate_messy_tables()
    rng = random.Random(name)
    data_dir = write_tables(tmp_path / "in", **tables | dict.fromkeys(FEED_TABLES, []))
    shuffled = {
        table: rng.sample(tables[table], len(tables[table])) for table in FEED_TABLES
    }

    def run_batch(batch_index: int):
        for table, rows in shuffled.items():
            append_rows(data_dir, table, rows[batch_index::3])
        return getattr(examples, name, getattr(streams, name))(
            spark, data_dir, out_dir=tmp_path / "out"
        )

    run_batch(0)
    if name == "stream_entities":
        run_batch(1)
    else:
        with crash(after_writes=LAST_STATE_WRITE.get(name, 1)):
            run_batch(1)
    assert_matches_sql(run_batch(2), messy_sql, build_statement(STREAMS[name]))


def test_late_file_merges_alerts_and_retracts_outage(spark, tmp_path):
    def make_delayed_trip_snapshot(offset_seconds: int) -> dict:
        return make_snapshot(
            make_trip_entity(make_stop_update(delay=400)), polled=86400 + offset_seconds
        )

    def run_streams():
        alerts = streams.stream_delay_alerts(spark, tmp_path, out_dir=tmp_path / "out")
        outages = streams.stream_feed_outages(spark, tmp_path, out_dir=tmp_path / "out")
        return collect_sorted_rows(
            alerts, "alert_start", "sightings", "trip_count"
        ), collect_sorted_rows(outages, "gap_seconds")

    write_tables(
        tmp_path,
        trip_snapshots=[
            make_delayed_trip_snapshot(-599),
            make_delayed_trip_snapshot(599),
            make_delayed_trip_snapshot(1199),
            make_delayed_trip_snapshot(1800),
        ],
    )
    assert run_streams() == (
        [(85801, 1, 1), (86999, 1, 1), (87599, 1, 1), (88200, 1, 1)],
        [(601,), (1198,)],
    )
    append_rows(tmp_path, "trip_snapshots", [make_delayed_trip_snapshot(0)])
    assert run_streams() == ([(85801, 3, 1), (87599, 1, 1), (88200, 1, 1)], [(601,)])


def test_new_timetable_version_recomputes_scores(spark, tmp_path):
    def collect_bucket_counts():
        scores = streams.stream_route_scores(spark, tmp_path, out_dir=tmp_path / "out")
        return collect_sorted_rows(scores, "hour_bucket", "sample_size")

    write_tables(
        tmp_path,
        trip_snapshots=[make_snapshot(make_trip_entity(make_stop_update()))],
        stop_times=[make_stop_time(time="08:00:00")],
    )
    assert collect_bucket_counts() == collect_bucket_counts() == [("am_peak", 1)]
    append_rows(tmp_path, "stop_times", [make_stop_time(time="12:00:00", version=2)])
    assert collect_bucket_counts() == [("midday", 1)]


def test_restart_without_new_snapshots_refreshes_stop_names(spark, tmp_path):
    write_tables(
        tmp_path,
        trip_snapshots=[make_snapshot(make_trip_entity(make_stop_update()))],
        stop_times=[make_stop_time()],
    )
    for version, name in enumerate(["Old Mill", "New Mill"]):
        append_rows(
            tmp_path,
            "stops",
            [{"schedule_version": version, "stop_id": "S1", "stop_name": name}],
        )
        scores = streams.stream_stop_scores(spark, tmp_path, out_dir=tmp_path)
        assert collect_sorted_rows(scores, "stop_name", "sample_size") == [(name, 1)]


@pytest.mark.parametrize(
    ("query", "table", "later"),
    [
        (streams.stream_route_delay_windows, "delay_windows/windows", 900),
        (streams.stream_delay_alerts, "delay_alerts/alerts", 3600),
    ],
)
def test_batch_does_not_rewrite_unaffected_partitions(
    spark, tmp_path, query, table, later
):
    def run_and_list_files(poll_time: int) -> set:
        append_rows(
            tmp_path,
            "trip_snapshots",
            [
                make_snapshot(
                    make_trip_entity(make_stop_update(delay=400)), polled=poll_time
                )
            ],
        )
        query(spark, tmp_path, out_dir=tmp_path)
        return set(tmp_path.glob(f"streams/{table}/*/*.parquet"))

    assert set() < run_and_list_files(0) < run_and_list_files(later)
    assert spark.read.parquet(f"{tmp_path}/streams/{table}").count() == 2


def test_quarantines_entire_snapshots_past_allowed_lateness(
    spark, messy_dir, messy_sql, tmp_path
):
    streams.stream_route_delay_windows(spark, messy_dir, out_dir=tmp_path)
    expected_sql = "SELECT source_file, entity FROM trip_snapshots WHERE epoch(landed_at) > run_timestamp + 3600"
    quarantined = spark.read.parquet(str(tmp_path / "streams/delay_windows/too_late"))
    assert not quarantined.isEmpty()
    assert_rows_equal(
        quarantined.select("source_file", "entity"),
        messy_sql.execute(expected_sql).fetchall(),
    )
