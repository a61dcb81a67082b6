SELECT route_id, count(*) AS turn_count, count(*) FILTER (delay_in > 300) AS late_in,
       count(*) FILTER (first_delay > 300) AS late_out,
       count(*) FILTER (delay_in > 300 AND first_delay > 300) AS passed_on,
       avg(delay_in - first_delay) AS avg_recovered_seconds
FROM (SELECT *, lag(last_delay) OVER duty AS delay_in, first_time - lag(last_time) OVER duty AS layover
      FROM run_summaries WHERE vehicle_id IS NOT NULL AND first_time IS NOT NULL
      WINDOW duty AS (PARTITION BY source_id, vehicle_id, service_date ORDER BY first_time, trip_id))
WHERE layover <= 1800 GROUP BY ALL
