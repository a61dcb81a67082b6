SELECT v.source_file, v.entity_position, v.vehicle_id, v.trip_id, latitude, longitude,
       t.run_timestamp AS matched_at, t.first_delay AS delay_seconds
FROM vehicle_rows v
LEFT JOIN trip_rows t
       ON t.source_id = v.source_id AND t.trip_id = v.trip_id AND abs(t.run_timestamp - v.run_timestamp) <= 90
WHERE v.trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.source_file, v.entity_position
                           ORDER BY t.run_timestamp DESC, t.entity_position) = 1
