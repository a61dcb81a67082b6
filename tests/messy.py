"""Synthetic transit data with low-cardinality values, so ties, duplicates, nulls and boundary values are common.

The polls span midnight and a DST transition, and the latest ones are live at the default time (``NOW``).
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import make_delivery, moment, make_snapshot, write_tables
from timepoint.config import TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.plans.examples import NOW
from timepoint.schemas import WEEKDAYS

DAY = 86400
DST_CHANGE_MIDNIGHT = 1774742400
SCHEDULE_VERSIONS = [DST_CHANGE_MIDNIGHT + days * DAY for days in (-8, -3, 0, 2)]
POLL_HOUR_OFFSETS = (-209, -158, -80, -29, 0, 1, 31, 64)
POLL_WINDOW_STARTS = [
    DST_CHANGE_MIDNIGHT + hours * 3600 - 900 for hours in POLL_HOUR_OFFSETS
] + [NOW - 1800]

TRIP_IDS = ["007", "7", "", " 7", *(f"T{number}" for number in range(10))]
ROUTE_IDS = ["1000_X1", "1000_X1", "2x_1", "N%", ""]
STOP_IDS = ["0001", "0001", "1", "", "B", "C", "É", "\U0001d49c", "ﬁ"]
STOP_NAMES = [
    "Old Cross",
    ' CROSS, "east" ',
    "Óran 5% hill",
    "Óran",
    "",
    "#1\\",
    "two\nlines",
    None,
]
DELAYS = [-90, -60, -59, 0, 0, 0, 30, 59, 60, 90, 120, 180, 300, 300, 301, 600]
EDGE_CASE_DELAYS = [None, -3600, -3599, 10799, 10800, 2**31 - 1, -(2**31)]
EDGE_CASE_EPOCHS = [None, "0", "-5", "", "soon", "1.5", "1775230200000", "9" * 20]
EDGE_CASE_DATES = [
    None,
    "",
    "2026-03-29",
    "20260230",
    "2026329",
    " 2026032",
    "+2026032",
    "undated",
    "../x",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "08:00",
    "8:00:00",
    " 7:05:09\t",
    "00:99:00",
    "-1:00:00",
    "aa:00:00",
    "08:00:00.5",
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (None, -8.0),
    (91.0, 0.0),
    (math.nan, 1.0),
    (0.0, 179.9999),
    (0.0, -179.9999),
    (90.0, 5.0),
]


class _MessyDataGenerator(random.Random):
    def usually(self, value, edge_cases=(None,), chance=0.08):
        return self.choice(edge_cases) if self.random() < chance else value

    def point(self, step_degrees: float) -> tuple:
        return self.usually(
            (
                53 + step_degrees * self.randrange(3),
                -8 + step_degrees * self.randrange(2),
            ),
            EDGE_CASE_COORDINATES,
            0.15,
        )

    def descriptor(self, polled_at: int) -> dict | None:
        service_date = moment(polled_at) - timedelta(days=self.random() < 0.2)
        return self.usually(
            {
                "trip_id": self.usually(self.choice(TRIP_IDS[:9])),
                "route_id": self.usually(self.choice(ROUTE_IDS)),
                "start_date": self.usually(f"{service_date:%Y%m%d}", EDGE_CASE_DATES),
                "direction_id": self.choice([0, 0, 1, None]),
                "schedule_relationship": self.choice(
                    ["SCHEDULED", "CANCELED", "ADDED", "canceled", None]
                ),
            },
            chance=0.02,
        )

    def stop_update(self, polled_at: int) -> dict | None:
        def make_event() -> dict | None:
            event_time = polled_at + 30 * self.randrange(-4, 8)
            raw_time = self.usually(
                str(event_time),
                [
                    *EDGE_CASE_EPOCHS,
                    None,
                    None,
                    f" {event_time} ",
                    str(polled_at - DAY),
                ],
                0.3,
            )
            delay = self.usually(self.choice(DELAYS), EDGE_CASE_DELAYS, 0.04)
            return self.usually({"delay": delay, "time": raw_time}, chance=0.2)

        fields = {
            "stop_sequence": self.usually(self.randrange(1, 7), [None, 2**40]),
            "stop_id": self.usually(self.choice(STOP_IDS)),
            "arrival": make_event(),
            "departure": make_event(),
            "schedule_relationship": self.choice(["SCHEDULED", "SKIPPED", None]),
        }
        return self.usually(fields, chance=0.02)

    def entity(self, feed: str, polled_at: int) -> dict | None:
        payload = {
            "trip": self.descriptor(polled_at),
            "vehicle": self.usually({"id": self.choice(["1", "01", "", None])}),
        }
        if feed == TRIP_UPDATES:
            payload_key = "trip_update"
            payload["stop_time_update"] = self.usually(
                [self.stop_update(polled_at) for _ in range(self.randrange(7))]
            )
        else:
            payload_key = "vehicle"
            payload["position"] = self.usually(
                dict(zip(("latitude", "longitude"), self.point(0.0002)), speed=0.0)
            )
            payload["timestamp"] = self.usually(
                str(polled_at - self.choice([0, 0, 30, 180])), EDGE_CASE_EPOCHS
            )
        return self.usually(
            {"id": self.usually("E"), payload_key: self.usually(payload, chance=0.03)},
            chance=0.02,
        )

    def poll(self, feed: str, source_id: int, polled_at: int) -> dict:
        header_timestamp = self.usually(
            str(polled_at - polled_at % 400), EDGE_CASE_EPOCHS, 0.2
        )
        entities = [self.entity(feed, polled_at) for _ in range(self.randrange(10))]
        return make_snapshot(polled=polled_at, source_id=source_id, feed=feed) | {
            "header": self.usually({"timestamp": header_timestamp}),
            "entity": self.usually(entities, chance=0.03),
            "landed_at": moment(
                polled_at + self.usually(5, [180, 180.5, 3600, 3601, 5 * DAY], 0.3)
            ),
        }

    def polls(self, feed: str) -> list[dict]:
        rows = []
        for source_id in (1, 2, 10, 7_000_000_000):
            poll_times = {
                start + 30 * self.randrange(60)
                for start in POLL_WINDOW_STARTS
                for _ in range(6)
            }
            rows += [
                self.poll(feed, source_id, polled_at)
                for polled_at in sorted(poll_times)
            ]
        self.shuffle(rows)
        return rows

    def deliveries(self, polls_by_feed: dict[str, list[dict]]) -> list[dict]:
        rows = []
        for delivery_id in range(1, 61):
            feed = self.choice(list(polls_by_feed))
            existing_poll = self.choice(polls_by_feed[feed][:8])
            poll = self.poll(
                feed,
                existing_poll["source_id"],
                existing_poll["run_timestamp"] + self.choice([0, 0, 7]),
            )
            row = make_delivery(
                delivery_id, poll, feed, landed_at=moment(NOW + self.randrange(3))
            )
            body = row["body"].replace("NaN", "null")
            malformed_bodies = [
                None,
                "",
                " \n",
                body[:-1],
                body[:40],
                body + "}",
                body + body,
                f"[{body}]",
                "null",
                "<html>",
            ]
            rows.append(
                row
                | {
                    "body": self.usually(body, malformed_bodies, 0.3),
                    "feed": self.usually(feed, ["alerts"]),
                }
            )
        return rows

    def timetable(self, version: int) -> dict[str, list[dict]]:
        def make_time(trip_index: int, sequence: int) -> str | None:
            return self.usually(
                f"{(7, 10, 16, 19, 24)[trip_index % 5]}:{sequence * 5 - 5:02}:00",
                EDGE_CASE_TIMES,
                0.05,
            )

        def choose_date(options: list[str]) -> str | None:
            return self.usually(self.choice(options), EDGE_CASE_DATES)

        service_ids = ["007", "7", "", "extra", None]
        return {
            "stop_times": [
                {
                    "trip_id": self.usually(trip_id, chance=0.02),
                    "stop_sequence": self.usually(sequence, [None, 1], 0.04),
                    "stop_id": self.usually(
                        STOP_IDS[(trip_index + sequence) % len(STOP_IDS)],
                        [None, "gone"],
                        0.04,
                    ),
                    "arrival_time": make_time(trip_index, sequence),
                    "departure_time": make_time(trip_index, sequence),
                }
                for trip_index, trip_id in enumerate(TRIP_IDS)
                for sequence in range(1, 6)
                for _ in range(self.usually(1, [0, 2, 2, 3]))
            ],
            "trips": [
                {
                    "trip_id": self.usually(trip_id),
                    "route_id": self.usually(ROUTE_IDS[trip_index % len(ROUTE_IDS)]),
                    "service_id": self.usually(
                        service_ids[trip_index % 3], service_ids, 0.3
                    ),
                }
                for trip_index, trip_id in enumerate(TRIP_IDS)
                for _ in range(self.choice([0, 1, 1, 1, 1, 2, 3]))
            ],
            "stops": [
                dict(
                    zip(("stop_lat", "stop_lon"), self.point(0.002)),
                    stop_id=stop_id,
                    stop_name=self.choice(STOP_NAMES),
                )
                for stop_id in [*STOP_IDS, None]
                for _ in range(self.choice([0, 1, 1, 2]))
            ]
            + [
                {"stop_id": "steady"},
                {"stop_id": "returning" if version != SCHEDULE_VERSIONS[1] else None},
            ],
            "routes": [
                {
                    "route_id": route_id,
                    "agency_id": self.choice(["A", "B", None]),
                    "route_type": self.choice([0, 3, None]),
                }
                for route_id in ROUTE_IDS[:-1]
            ],
            "calendar": [
                {
                    **{
                        weekday: self.usually(
                            int(self.random() < (0.4 if weekday[0] == "s" else 0.8))
                        )
                        for weekday in WEEKDAYS
                    },
                    "service_id": service_id,
                    "start_date": choose_date(["20260320", "20260326"]),
                    "end_date": choose_date(["20260325", "20260405", "20260405"]),
                }
                for service_id in ["007", "007", "7", "", None]
            ],
            "calendar_dates": [
                {
                    "service_id": self.choice(service_ids),
                    "date": choose_date(["20260329", "20260330", "20260401"]),
                    "exception_type": self.choice([1, 1, 2, 3, None]),
                }
                for _ in range(12)
            ],
        }


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the generated rows, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    polls_by_feed = {
        feed: generator.polls(feed) for feed in (TRIP_UPDATES, VEHICLE_POSITIONS)
    }
    tables = {
        "trip_snapshots": polls_by_feed[TRIP_UPDATES],
        "vehicle_snapshots": polls_by_feed[VEHICLE_POSITIONS],
        "landed_files": generator.deliveries(polls_by_feed),
    }
    for version in SCHEDULE_VERSIONS:
        for table_name, rows in generator.timetable(version).items():
            tables.setdefault(table_name, []).extend(
                row | {"schedule_version": version} for row in rows
            )
    return tables


def write_messy_tables(output_dir: Path, seed: int = 1) -> str:
    return write_tables(output_dir, **generate_messy_tables(seed))
