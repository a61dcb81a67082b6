-- Every usable stop update, looked up once in the newest timetable and once in that of its day.
WITH lookups AS (
    SELECT *, 'newest' AS lookup,
           (SELECT max(schedule_version) FROM stop_times) AS calls_version,
           (SELECT max(schedule_version) FROM trips) AS trips_version,
           (SELECT max(schedule_version) FROM calendar) AS calendar_version
    FROM update_rows WHERE is_usable
    UNION ALL
    SELECT * EXCLUDE (version), 'in_force', version, version, version
    FROM (SELECT *, coalesce((SELECT max(schedule_version)
                              FROM (SELECT DISTINCT schedule_version FROM stop_times)
                              WHERE schedule_version <= run_timestamp),
                             (SELECT min(schedule_version) FROM stop_times)) AS version
          FROM update_rows WHERE is_usable)
)
SELECT u.*,
       (u.service_date - DATE '1970-01-01') * 86400 + s.arrival_seconds AS scheduled_arrival_unix,
       coalesce(reported_time, scheduled_arrival_unix + delay_seconds) AS observed_arrival_unix,
       (observed_arrival_unix % 86400 + 86400) % 86400 // 3600 AS utc_hour,
       CASE WHEN c.saturday = 1 THEN 'saturday' WHEN c.sunday = 1 THEN 'sunday' ELSE 'weekday' END AS day_type,
       CASE WHEN utc_hour BETWEEN 7 AND 9 THEN 'am_peak' WHEN utc_hour BETWEEN 10 AND 15 THEN 'midday'
            WHEN utc_hour BETWEEN 16 AND 18 THEN 'pm_peak' WHEN utc_hour BETWEEN 19 AND 22 THEN 'evening'
            ELSE 'night' END AS hour_bucket
FROM lookups u
LEFT JOIN timed_stop_times s
       ON s.schedule_version = calls_version AND s.trip_id = u.trip_id AND s.stop_sequence = u.stop_sequence
LEFT JOIN trips t ON t.schedule_version = trips_version AND t.trip_id = u.trip_id
LEFT JOIN calendar c ON c.schedule_version = calendar_version AND c.service_id = t.service_id
