WITH groups AS (
    SELECT stop_id, day_type, hour_bucket, 300 AS threshold_seconds, list(delay_seconds) AS delays
    FROM stop_events GROUP BY ALL
)
SELECT s.stop_id, stop_name, stop_lat, stop_lon, day_type, hour_bucket, score_1_to_5, pct_on_time,
       avg_delay_minutes, delay_stddev_minutes, sample_size, TIMESTAMP '2026-04-03 15:30:00' AS last_updated
FROM ($scored) s
LEFT JOIN stop_details d
       ON d.stop_id = s.stop_id AND d.schedule_version = (SELECT max(schedule_version) FROM stops)
