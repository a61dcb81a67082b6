WITH groups AS (
    SELECT route_id, day_type, hour_bucket, 300 AS threshold_seconds, list(delay_seconds) AS delays
    FROM classed_updates
    SEMI JOIN (SELECT * FROM visit_reports WHERE recency = 1) USING (source_file, entity_position, update_position)
    WHERE lookup = 'newest' GROUP BY ALL
)
SELECT route_id, day_type, hour_bucket, v.score_1_to_5, v.pct_on_time, v.avg_delay_minutes,
       coalesce(v.sample_size, 0) AS sample_size, p.score_1_to_5 AS published_score,
       p.sample_size AS published_sample_size
FROM route_scores p LEFT JOIN ($scored) v USING (route_id, day_type, hour_bucket)
