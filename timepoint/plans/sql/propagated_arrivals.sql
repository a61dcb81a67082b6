SELECT source_id, entity_position, c.stop_sequence, c.trip_id, c.stop_id, delay_seconds,
       u.stop_sequence = c.stop_sequence AS is_reported,
       epoch(timezone('Europe/Dublin', service_date + TIME '12:00'))::BIGINT - 43200
           + arrival_seconds + delay_seconds AS predicted_time
FROM update_rows u JOIN current_timetable c ON c.trip_id = u.trip_id AND u.stop_sequence <= c.stop_sequence
WHERE is_live AND service_date IS NOT NULL AND delay_seconds > -3600 AND delay_seconds < 10800
QUALIFY row_number() OVER (PARTITION BY source_id, entity_position, c.stop_sequence
                           ORDER BY u.stop_sequence DESC, update_position DESC) = 1
