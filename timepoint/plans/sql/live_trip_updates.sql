WITH lists AS (
    SELECT source_file, entity_position,
           list({stop_id: stop_id, stop_sequence: stop_sequence,
                 arrival_delay_sec: arrival_delay, arrival_time: if(arrival_epoch > 0, arrival_epoch, NULL),
                 departure_delay_sec: departure_delay,
                 departure_time: if(departure_epoch > 0, departure_epoch, NULL)}
                ORDER BY update_position) AS simplified
    FROM update_rows WHERE is_live GROUP BY ALL
)
SELECT source_id, entity_position, if(feed_timestamp > 0, feed_timestamp, NULL) AS feed_timestamp, entity_id,
       trip_id, route_id, coalesce(simplified, []) AS stop_time_updates
FROM trip_rows LEFT JOIN lists USING (source_file, entity_position)
WHERE is_live AND has_payload
