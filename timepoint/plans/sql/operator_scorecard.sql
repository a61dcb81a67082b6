WITH operators AS (
    SELECT * FROM routes WHERE schedule_version = (SELECT max(schedule_version) FROM routes)
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY agency_id, route_type) = 1
), groups AS (
    SELECT (3 - grouping(agency_id) - grouping(route_type) - grouping(day_type))::INT AS detail_level,
           agency_id, route_type, day_type, count(DISTINCT route_id) AS route_count,
           300 AS threshold_seconds, list(delay_seconds) AS delays
    FROM stop_events LEFT JOIN operators USING (route_id)
    GROUP BY ROLLUP (agency_id, route_type, day_type) HAVING count(*) > 0
)
SELECT detail_level, agency_id, route_type, day_type, sample_size, route_count, on_time_share,
       avg_delay_seconds, score_1_to_5
FROM ($scored)
