WITH loaded AS (
    SELECT *, CASE WHEN landed_at < TIMESTAMPTZ '2026-03-22 02:00:00+00' THEN 1
                   WHEN landed_at < TIMESTAMPTZ '2026-03-29 02:00:00+00' THEN 2 ELSE 3 END AS own_load
    FROM classed_updates WHERE lookup = 'newest'
), groups AS (
    SELECT load_number, route_id, day_type, hour_bucket, 300 AS threshold_seconds,
           count(*) FILTER (own_load = load_number) AS new_events, list(delay_seconds) AS delays
    FROM loaded JOIN (VALUES (1), (2), (3)) loads(load_number) ON own_load <= load_number
    GROUP BY ALL
)
SELECT load_number, route_id, day_type, hour_bucket, new_events, score_1_to_5, pct_on_time,
       avg_delay_minutes, delay_stddev_minutes, sample_size
FROM ($scored)
