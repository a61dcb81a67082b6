SELECT source_id, vehicle_id, DATE '1970-01-01' + (fix_time // 86400)::INT AS fix_date, count(*) AS fix_count,
       count(*) FILTER (speed > 40) AS jump_count,
       coalesce(sum(step_metres) FILTER (speed <= 40), 0) AS distance_metres,
       coalesce(sum(step_seconds) FILTER (speed <= 40), 0)::BIGINT AS tracked_seconds,
       3.6 * distance_metres / nullif(tracked_seconds, 0) AS avg_speed_kmh
FROM (SELECT *, if(step_seconds <= 600, step_metres / step_seconds, NULL) AS speed FROM vehicle_tracks)
GROUP BY source_id, vehicle_id, fix_date
