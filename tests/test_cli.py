"""Tests for running named queries from the command line."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.builders import (
    append_rows,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import collect_sorted_rows
from timepoint import cli
from timepoint.operators.journeys import Departure
from timepoint.operators.lookups import ScoreFilter


def test_queries_are_listed_and_run_by_name(spark, messy_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_named_queries())
    saturday_morning = "1774686600"
    cli.main(
        [
            "query",
            "stop_reliability_now",
            messy_dir,
            "--now",
            saturday_morning,
            "--save",
            str(tmp_path / "out"),
        ]
    )
    labels_df = spark.read.parquet(str(tmp_path / "out")).select(
        "day_label", "bucket_label"
    )
    assert labels_df.distinct().collect() == [("Saturday", "AM Peak")]
    with pytest.raises(SystemExit, match="does not take now"):
        cli.main(["query", "feed_health", messy_dir, "--now", saturday_morning])


@pytest.mark.parametrize(
    ("query", "name", "text", "value"),
    [
        ("stop_profiles", "stop_id", "007", "007"),
        ("search_stops", "texts", "cross", ["cross"]),
        ("threshold_sensitivity", "thresholds", "[60, 90]", [60, 90]),
        ("better_nearby_stops", "walk_metres", "250", 250.0),
        ("incremental_route_scores", "is_final", "false", False),
        ("late_run_model", "first_test_date", "2024-01-31", date(2024, 1, 31)),
        ("reliability_table", "orders", '[["route_id", false]]', [("route_id", False)]),
        (
            "filter_route_scores",
            "requests",
            '{"confident_only": true}',
            [ScoreFilter(confident_only=True)],
        ),
        (
            "earliest_arrivals",
            "start",
            '{"stop_id": "07", "service_date": "2024-01-31", "seconds": 60}',
            Departure("07", date(2024, 1, 31), 60),
        ),
    ],
)
def test_arguments_are_parsed_to_declared_types(query, name, text, value):
    assert cli.parse_query_arguments(cli.get_named_queries()[query], {name: text}) == {
        name: value
    }


def test_now_defaults_to_current_time_and_invalid_or_missing_arguments_are_rejected(
    spark, messy_dir
):
    queries = cli.get_named_queries()
    [last_updated] = (
        queries["route_scores"](spark, messy_dir)
        .selectExpr("unix_seconds(last_updated)")
        .first()
    )
    assert last_updated == pytest.approx(time.time(), abs=600)
    with pytest.raises(SystemExit, match="Cannot read now=soon"):
        cli.parse_query_arguments(queries["stop_boards"], {"now": "soon"})
    with pytest.raises(SystemExit, match="needs --set for texts"):
        cli.parse_query_arguments(queries["search_stops"], {})


def test_output_table_is_readable_while_stream_keeps_running(spark, tmp_path):
    def read_stops_after_batch(batch_id: int) -> list[tuple]:
        deadline = time.monotonic() + 120
        while not (stream_dir / f"checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)
        return collect_sorted_rows(
            spark.read.parquet(str(stream_dir / "visits")), "stop_id"
        )

    data_dir = write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(make_trip_entity(make_stop_update(stop_id="first")))
        ],
    )
    stream_dir = tmp_path / "streams/stop_visits"
    command = [
        "query",
        "stream_stop_visits",
        data_dir,
        "--out-dir",
        data_dir,
        "--interval",
        "1 second",
    ]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(cli.main, command)
        try:
            assert read_stops_after_batch(0) == [("first",)]
            append_rows(
                data_dir,
                "trip_snapshots",
                [
                    make_snapshot(
                        make_trip_entity(make_stop_update(stop_id="revised")),
                        source_id=2,
                    )
                ],
            )
            assert read_stops_after_batch(1) == [("revised",)]
        finally:
            for query in spark.streams.active:
                query.stop()
