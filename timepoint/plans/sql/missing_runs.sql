SELECT * FROM (
    SELECT route_id, trip_id, service_date,
           epoch(timezone('Europe/Dublin', service_date + TIME '12:00'))::BIGINT - 43200
               + min(departure_seconds) AS planned_start
    FROM planned_runs JOIN current_timetable USING (trip_id) GROUP BY route_id, trip_id, service_date
) r
WHERE EXISTS (FROM trip_rows e WHERE e.route_id = r.route_id AND abs(e.run_timestamp - planned_start) <= 180)
  AND NOT EXISTS (FROM trip_rows e WHERE e.trip_id = r.trip_id AND e.service_date = r.service_date)
