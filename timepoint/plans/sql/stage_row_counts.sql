SELECT 'route_scores' AS stage, count(*) AS row_count, count(score_1_to_5) AS confident_count FROM route_scores
UNION ALL SELECT 'stop_scores', count(*), count(score_1_to_5) FROM stop_scores
UNION ALL SELECT 'stop_events', count(*), NULL FROM stop_events
UNION ALL SELECT 'trip_update_entities', count(*), NULL FROM trip_rows
UNION ALL SELECT 'vehicle_entities', count(*), NULL FROM vehicle_rows
UNION ALL SELECT 'raw_stop_events', count(*), NULL FROM update_rows
          WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL SELECT 'stop_times', count(*), NULL FROM timed_stop_times WHERE is_current
UNION ALL SELECT 'trips', count(*), NULL FROM current_trips
UNION ALL SELECT 'calendar', count(*), NULL FROM calendar
          WHERE schedule_version = (SELECT max(schedule_version) FROM calendar)
