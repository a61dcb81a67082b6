WITH faults AS (
    SELECT schedule_version, trip_id, unnest([
        if(stop_sequence IS NULL, 'no_sequence', NULL),
        if((SELECT count(*) FROM stop_times o WHERE o.schedule_version = s.schedule_version
            AND o.trip_id = s.trip_id AND o.stop_sequence = s.stop_sequence) > 1, 'repeated_call', NULL),
        if(arrival_time IS NOT NULL AND arrival_seconds IS NULL, 'bad_time', NULL),
        if(EXISTS (FROM timed_stop_times o WHERE o.schedule_version = s.schedule_version AND o.trip_id = s.trip_id
                   AND o.stop_sequence < s.stop_sequence AND o.arrival_seconds > s.arrival_seconds),
           'time_backwards', NULL),
        if(EXISTS (FROM trips o WHERE o.schedule_version = s.schedule_version AND o.trip_id = s.trip_id),
           NULL, 'unknown_trip'),
        if(EXISTS (FROM stops o WHERE o.schedule_version = s.schedule_version AND o.stop_id = s.stop_id),
           NULL, 'unknown_stop')]) AS fault
    FROM timed_stop_times s
    UNION ALL
    SELECT schedule_version, trip_id, unnest([
        if((SELECT count(*) FROM trips o WHERE o.schedule_version = t.schedule_version
            AND o.trip_id = t.trip_id) > 1, 'repeated_trip', NULL),
        if(EXISTS (FROM calendar o WHERE o.schedule_version = t.schedule_version AND o.service_id = t.service_id),
           NULL, 'unknown_service')])
    FROM trips t
)
SELECT *, count(*) AS fault_count FROM faults WHERE fault IS NOT NULL GROUP BY ALL
