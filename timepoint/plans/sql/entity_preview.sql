SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY source_file, entity_position)::INT AS row_position,
       source_file, entity_position, feed_timestamp, entity_id, trip_id, route_id
FROM (SELECT * FROM trip_rows UNION ALL BY NAME SELECT * FROM vehicle_rows)
QUALIFY row_position <= 3
