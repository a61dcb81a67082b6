WITH groups AS (
    SELECT route_id, date_trunc('week', service_date)::DATE AS week_start, 300 AS threshold_seconds,
           list(delay_seconds) AS delays
    FROM classed_updates WHERE lookup = 'newest' AND service_date IS NOT NULL GROUP BY ALL
), weeks AS ($scored)
SELECT w.route_id, w.week_start, w.sample_size, w.pct_on_time, w.score_1_to_5,
       p.score_1_to_5 AS previous_score, w.score_1_to_5 - p.score_1_to_5 AS score_change,
       CASE WHEN w.score_1_to_5 IS NOT NULL THEN rank() OVER (
           PARTITION BY w.week_start ORDER BY w.score_1_to_5 DESC NULLS LAST, w.pct_on_time DESC) END AS week_rank
FROM weeks w LEFT JOIN weeks p ON p.route_id = w.route_id AND p.week_start = w.week_start - 7
