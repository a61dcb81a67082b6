SELECT route_id, direction_id, stop_id, count(*) AS headway_count, count(*) FILTER (headway < 120) AS bunched_count,
       avg(headway) AS avg_headway_seconds,
       sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_seconds
FROM (SELECT *, observed_time - lag(observed_time) OVER (PARTITION BY route_id, direction_id, stop_id
                                                         ORDER BY observed_time) AS headway
      FROM stop_visits WHERE stop_id IS NOT NULL AND observed_time IS NOT NULL)
WHERE headway <= 3600 GROUP BY ALL
