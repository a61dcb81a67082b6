WITH timed AS (
    SELECT route_id, delay_seconds, timezone('Europe/Dublin', to_timestamp(coalesce(
               observed_time,
               epoch(timezone('Europe/Dublin', service_date + TIME '12:00')) - 43200
                   + arrival_seconds + delay_seconds))) AS clock
    FROM visit_reports LEFT JOIN current_timetable USING (trip_id, stop_sequence)
), groups AS (
    SELECT route_id, CASE isodow(clock) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END AS day_type,
           CASE WHEN hour(clock) BETWEEN 7 AND 9 THEN 'am_peak' WHEN hour(clock) BETWEEN 10 AND 15 THEN 'midday'
                WHEN hour(clock) BETWEEN 16 AND 18 THEN 'pm_peak' WHEN hour(clock) BETWEEN 19 AND 22 THEN 'evening'
                ELSE 'night' END AS hour_bucket,
           300 AS threshold_seconds, list(delay_seconds) AS delays
    FROM timed WHERE clock IS NOT NULL GROUP BY ALL
)
SELECT route_id, day_type, hour_bucket, score_1_to_5, pct_on_time, avg_delay_minutes, delay_stddev_minutes,
       sample_size
FROM ($scored)
