SELECT source_file, entity_position, update_position, route_id, trip_id, stop_id, delay_seconds,
       CASE WHEN route_id IS NULL THEN 'no_route' WHEN trip_id IS NULL THEN 'no_trip'
            WHEN delay_seconds IS NULL THEN 'no_delay' WHEN delay_seconds < 0 THEN 'too_early'
            ELSE 'too_late' END AS reason
FROM update_rows WHERE NOT is_usable
