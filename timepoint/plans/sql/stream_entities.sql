SELECT feed, source_file, entity_position, feed_timestamp, entity_id, trip_id, vehicle_id,
       len(updates) AS stop_update_count
FROM trip_rows
UNION ALL
SELECT feed, source_file, entity_position, feed_timestamp, entity_id, trip_id, vehicle_id, 0
FROM vehicle_rows
