SELECT source_file, entity_position, update_position, feed_timestamp, route_id, trip_id, start_date,
       stop_id, stop_sequence, delay_seconds, reported_time
FROM update_rows WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
