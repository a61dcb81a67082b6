WITH forecast AS (
    SELECT source_id, trip_id, service_date, list_distinct(list(vehicle_id)) AS by_trips
    FROM trip_rows WHERE state IS DISTINCT FROM 'CANCELED' GROUP BY ALL
), located AS (
    SELECT source_id, trip_id, service_date, list_distinct(list(vehicle_id)) AS by_positions
    FROM vehicle_rows GROUP BY ALL
)
SELECT source_id, service_date, count(*) AS run_count,
       count(*) FILTER (by_positions IS NULL) AS unlocated_runs,
       count(*) FILTER (by_trips IS NULL) AS unforecast_runs,
       count(*) FILTER (len(by_trips) > 0 AND len(by_positions) > 0 AND NOT list_has_any(by_trips, by_positions))
           AS conflicting_runs
FROM forecast FULL JOIN located USING (source_id, trip_id, service_date)
WHERE trip_id IS NOT NULL AND service_date IS NOT NULL GROUP BY 1, 2
