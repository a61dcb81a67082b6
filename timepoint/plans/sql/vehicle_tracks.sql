WITH fixes AS (
    SELECT source_id, vehicle_id, fix_time, latitude, longitude, trip_id, service_date FROM vehicle_rows
    WHERE vehicle_id IS NOT NULL AND fix_time BETWEEN run_timestamp - 86400 AND run_timestamp + 86400
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY source_id, vehicle_id, fix_time
                               ORDER BY run_timestamp, entity_position) = 1
)
SELECT *, fix_time - lag(fix_time) OVER track AS step_seconds,
       2 * 6371000 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
                               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                                 * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2)) AS step_metres
FROM fixes WINDOW track AS (PARTITION BY source_id, vehicle_id ORDER BY fix_time)
