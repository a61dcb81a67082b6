WITH groups AS (
    SELECT route_id, day_type, hour_bucket, 300 AS threshold_seconds, list(delay_seconds) AS delays
    FROM stop_events GROUP BY ALL
)
SELECT route_id, day_type, hour_bucket, score_1_to_5, pct_on_time, avg_delay_minutes, delay_stddev_minutes,
       0::DOUBLE AS cancellation_rate, sample_size, TIMESTAMP '2026-04-03 15:30:00' AS last_updated
FROM ($scored)
