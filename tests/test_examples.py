"""End-to-end tests on the sample network for queries that have no SQL equivalent."""

import duckdb
import pytest

from timepoint.plans import examples, models, operations
from timepoint.plans.sql import prepend_dependencies

# Maps each query to a SQL predicate that its result must satisfy.
EXAMPLE_INVARIANTS = {
    examples.end_delay_model: "avg(abs(predicted_delay - actual_delay)) < 0.8 * avg(abs(known_delay - actual_delay))",
    examples.late_run_model: "avg((late_probability - ended_late::INT) ^ 2) < var_pop(ended_late::INT)",
    examples.sparse_bucket_estimates: "corr(estimated_share, test_share) > 0.1 AND max(train_count) < 30",
    examples.reliable_journey_planning: """bool_and(
        arrival_probability > 0 AND arrival_probability < 1 AND itinerary LIKE '% from 0001 to %'
        AND arrival_seconds BETWEEN departure_seconds AND 18 * 3600 AND departure_seconds >= 16 * 3600)""",
    examples.earliest_arrivals: "min(arrival_seconds) >= 16 * 3600 AND max(ride_count) > 1",
    examples.travel_times_from_hub: "count(DISTINCT stop_id) = count(*)",
    models.route_profile_clusters: "count(DISTINCT cluster_id) = 4 AND count(DISTINCT route_id) = count(*)",
    models.match_vehicles_to_trips: "count(trip_id) > count(*) / 2 AND max(confidence) <= 1",
}


@pytest.mark.parametrize("query", EXAMPLE_INVARIANTS)
def test_result_satisfies_invariant(spark, sample_dir, query):
    result = duckdb.connect().from_arrow(query(spark, sample_dir).toArrow())
    assert result.aggregate(
        f"count(*) > 0, {EXAMPLE_INVARIANTS[query]}"
    ).fetchall() == [(True, True)]


def test_arrivals_from_positions_match_trip_feed(spark, sample_dir, sample_sql):
    sample_sql.register(
        "arrivals", operations.arrivals_from_positions(spark, sample_dir).toArrow()
    )
    tracked_runs_sql = """(SELECT trip_id, service_date, min(fix_time) AS first_fix, max(fix_time) AS last_fix
                  FROM vehicle_tracks WHERE service_date IS NOT NULL GROUP BY ALL)"""

    def fetch_scalar(sql: str):
        return sample_sql.execute(prepend_dependencies(sql)).fetchone()[0]

    assert fetch_scalar("SELECT count(*) FROM arrivals") == fetch_scalar(
        f"SELECT count(*) FROM {tracked_runs_sql} JOIN current_timetable USING (trip_id)"
    )
    assert 0.8 < fetch_scalar(
        f"""SELECT avg(coalesce(abs(inferred_time - reported_time) <= 60, false)::INT)
            FROM arrivals JOIN {tracked_runs_sql} USING (trip_id, service_date)
            WHERE reported_time BETWEEN first_fix AND last_fix"""
    )
    assert not fetch_scalar(
        """SELECT count(*) FROM arrivals a JOIN arrivals b USING (trip_id, service_date)
           WHERE a.stop_sequence < b.stop_sequence AND a.inferred_time > b.inferred_time"""
    )
