SELECT p.*,
       (SELECT max(feed_timestamp) FROM polls
        WHERE feed = 'trip_updates' AND is_live AND feed_timestamp > 0) AS feed_timestamp,
       coalesce((SELECT list({trip_id: trip_id, route_id: route_id, predicted_time: predicted_time,
                              delay_sec: delay_sec} ORDER BY board_position)
                 FROM upcoming_arrivals a WHERE a.stop_id = p.stop_id), []) AS arrivals
FROM stop_profiles p
