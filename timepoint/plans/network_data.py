"""Derived tables shared by many queries. Each reads only the feed fields it needs."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.config import (
    DEFAULT_SCORING_RULES,
    TRIP_UPDATES,
    VEHICLE_POSITIONS,
    ScoringRules,
)
from timepoint.jobs.layout import DataFolder
from timepoint.operators import (
    events,
    live,
    scoring,
    service,
    timetable,
    vehicles,
    visits,
)
from timepoint.operators.entities import explode_feed_entities
from timepoint.sources.inputs import InputTables
from timepoint.sources.schedule import SCORING_TABLES
from timepoint.sources.tables import CachedTableReader, has_table, read_table


class NetworkData(InputTables):
    """Provides access to a data folder's input tables and the tables derived from them."""

    def trip_entities(self) -> DataFrame:
        """Return the trip entities, pruned to the fields needed to compute delays."""
        return explode_feed_entities(self.snapshots(TRIP_UPDATES, events.EVENT_FIELDS))

    def events(self) -> DataFrame:
        """Return all historical stop events, matched against the latest timetable."""
        return events.stop_events(self.trip_entities(), self.timetable())

    def event_counts(self, *keys: str) -> DataFrame:
        """Count stop events grouped by ``keys``, as ``event_count``."""
        return events.aggregate_event_totals(
            self.trip_entities(),
            self.timetable(),
            keys,
            [F.count("*").alias("event_count")],
        )

    def totals(
        self, *keys: str, rules: ScoringRules = DEFAULT_SCORING_RULES
    ) -> DataFrame:
        """Aggregate stop events by ``keys`` into additive delay totals."""
        return scoring.aggregate_feed_totals(
            self.trip_entities(), self.timetable(), keys, rules
        )

    def route_scores(
        self, rules: ScoringRules = DEFAULT_SCORING_RULES, as_of: datetime | None = None
    ) -> DataFrame:
        """Compute route scores over the full history."""
        return scoring.build_route_scores(
            self.totals(*scoring.ROUTE_KEY, rules=rules), rules, as_of
        )

    def stop_scores(
        self, rules: ScoringRules = DEFAULT_SCORING_RULES, as_of: datetime | None = None
    ) -> DataFrame:
        """Compute stop scores over the full history."""
        self.newest_versions(*SCORING_TABLES, "stops")
        totals = self.totals(*scoring.STOP_KEY, rules=rules)
        return scoring.build_stop_scores(totals, self.current("stops"), rules, as_of)

    def published_route_scores(self) -> DataFrame:
        """Read the route scores published to this folder, or compute them if there are none."""
        return self._published("route_scores", self.route_scores)

    def published_stop_scores(self) -> DataFrame:
        """Read the stop scores published to this folder, or compute them if there are none."""
        return self._published("stop_scores", self.stop_scores)

    def followed_route_scores(self) -> Callable[[], DataFrame]:
        """Return a callable that loads the latest ``published_route_scores``, for use in streaming jobs."""
        return CachedTableReader(
            self.spark, self._table_path("route_scores"), self.route_scores
        ).latest

    def followed_stop_scores(self) -> Callable[[], DataFrame]:
        """Return a callable that loads the latest ``published_stop_scores``, for use in streaming jobs."""
        return CachedTableReader(
            self.spark, self._table_path("stop_scores"), self.stop_scores
        ).latest

    def live(self, feed: str) -> DataFrame:
        """Return the latest snapshot of ``feed`` for each source."""
        return live.get_latest_snapshots(self.latest_snapshots(feed, live.LIVE_FIELDS))

    def reports(self) -> DataFrame:
        """Return all stop visit reports, before deduplication."""
        return visits.extract_visit_reports(
            explode_feed_entities(self.snapshots(TRIP_UPDATES, visits.VISIT_FIELDS))
        )

    def visits(self, *columns: str) -> DataFrame:
        """Return one row per stop visit with its delay and ``columns``, or all columns if none are given."""
        return visits.stop_visits(
            self.reports(),
            (*columns, "delay_seconds") if columns else visits.REPORT_COLUMNS,
        )

    def runs(self) -> DataFrame:
        """Return one summary row per trip run."""
        return visits.summarise_runs(
            self.visits("route_id", "source_id", "vehicle_id", "observed_time")
        )

    def segments(self) -> DataFrame:
        """Return the added delay and travel time between consecutive stops."""
        return visits.segment_delays(
            self.visits("stop_id", "source_id", "observed_time")
        )

    def run_states(self) -> DataFrame:
        """Return the latest state of each reported run."""
        return service.run_states(
            explode_feed_entities(self.snapshots(TRIP_UPDATES, service.RUN_FIELDS))
        )

    def fixes(self) -> DataFrame:
        """Return the valid vehicle positions."""
        snapshots = self.snapshots(VEHICLE_POSITIONS, vehicles.TRACK_FIELDS)
        return vehicles.extract_vehicle_fixes(explode_feed_entities(snapshots))

    def calls(self) -> DataFrame:
        """Return the deduplicated calls (stop times) of the latest timetable."""
        return timetable.deduplicate_calls(self.current("stop_times"))

    def planned(self) -> tuple[DataFrame, DataFrame]:
        """Return the trips of the latest timetable and the active dates of each service."""
        trips, calendar, exceptions = self.all_current(
            "trips", "calendar", "calendar_dates"
        )
        return trips, service.get_active_services(calendar, exceptions)

    def _table_path(self, name: str) -> str:
        return DataFolder(self.spark, self.folder).table(name)

    def _published(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        path = self._table_path(name)
        return (
            read_table(self.spark, path) if has_table(self.spark, path) else compute()
        )
