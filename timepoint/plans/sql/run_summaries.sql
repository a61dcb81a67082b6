SELECT trip_id, service_date, first(route_id ORDER BY stop_sequence) AS route_id,
       first(source_id ORDER BY stop_sequence) AS source_id, first(vehicle_id ORDER BY stop_sequence) AS vehicle_id,
       count(*) AS visit_count, first(delay_seconds ORDER BY stop_sequence) AS first_delay,
       last(delay_seconds ORDER BY stop_sequence) AS last_delay, max(delay_seconds) AS max_delay,
       count(*) FILTER (delay_seconds > 300) AS late_visits,
       min(stop_sequence) FILTER (delay_seconds > 300) AS first_late_sequence,
       min(observed_time) AS first_time, max(observed_time) AS last_time
FROM stop_visits GROUP BY trip_id, service_date
