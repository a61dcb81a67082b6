WITH known AS (
    SELECT trip_id, list(route_id) AS route_ids FROM current_trips GROUP BY ALL
), calls AS (
    SELECT trip_id, stop_sequence, list(stop_id) AS stop_ids, count(arrival_seconds) AS timed
    FROM timed_stop_times WHERE is_current GROUP BY ALL
)
SELECT route_id, count(*) AS update_count,
       count(*) FILTER (route_ids IS NULL) AS unknown_trip,
       count(*) FILTER (NOT list_contains(route_ids, route_id)) AS other_route,
       count(*) FILTER (stop_ids IS NULL) AS unknown_call,
       count(*) FILTER (len(stop_ids) > 1) AS repeated_call,
       count(*) FILTER (timed = 0) AS untimed_call,
       count(*) FILTER (NOT list_contains(stop_ids, stop_id)) AS other_stop
FROM update_rows LEFT JOIN known USING (trip_id) LEFT JOIN calls USING (trip_id, stop_sequence)
WHERE route_id IS NOT NULL AND trip_id IS NOT NULL GROUP BY ALL
