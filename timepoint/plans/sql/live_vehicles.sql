SELECT source_id, entity_position, if(feed_timestamp > 0, feed_timestamp, NULL) AS feed_timestamp, entity_id,
       vehicle_id, trip_id, route_id, latitude, longitude, bearing, speed,
       if(fix_time > 0, fix_time, NULL) AS fix_time
FROM vehicle_rows WHERE is_live AND has_payload
