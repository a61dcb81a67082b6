WITH groups AS (
    SELECT *, unnest([60, 180, 300, 600]) AS threshold_seconds
    FROM (SELECT route_id, day_type, hour_bucket, list(delay_seconds) AS delays FROM stop_events GROUP BY ALL)
)
SELECT route_id, day_type, hour_bucket, threshold_seconds, t.sample_size, on_time_count, t.score_1_to_5,
       t.score_1_to_5 - p.score_1_to_5 AS score_change
FROM ($scored) t JOIN route_scores p USING (route_id, day_type, hour_bucket)
