SELECT route_id, trip_id, stop_id, stop_sequence, start_date AS service_date, scheduled_arrival_unix,
       observed_arrival_unix, delay_seconds, day_type, hour_bucket, feed_timestamp,
       calls_version AS schedule_version
FROM classed_updates WHERE lookup = 'in_force'
