SELECT trip_id, stop_sequence, stop_id, arrival_seconds, departure_seconds,
       count(*) OVER (PARTITION BY trip_id, stop_sequence) AS row_count
FROM timed_stop_times
WHERE is_current AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence
                           ORDER BY arrival_seconds, departure_seconds, stop_id) = 1
