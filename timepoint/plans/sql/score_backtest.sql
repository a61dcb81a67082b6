WITH groups AS (
    SELECT route_id, day_type, hour_bucket, service_date >= DATE '2026-03-30' AS is_later,
           300 AS threshold_seconds, list(delay_seconds) AS delays
    FROM classed_updates WHERE lookup = 'newest' AND service_date IS NOT NULL GROUP BY ALL
), periods AS ($scored)
SELECT earlier.score_1_to_5, count(*) AS bucket_count, sum(later.sample_size)::BIGINT AS later_sample_size,
       sum(later.on_time_count) / sum(later.sample_size) AS later_on_time_share,
       avg(later.score_1_to_5) AS avg_later_score,
       avg((abs(later.score_1_to_5 - earlier.score_1_to_5) <= 0.5)::INT) AS steady_share
FROM periods earlier JOIN periods later USING (route_id, day_type, hour_bucket)
WHERE NOT earlier.is_later AND later.is_later AND earlier.score_1_to_5 + later.score_1_to_5 IS NOT NULL
GROUP BY earlier.score_1_to_5
