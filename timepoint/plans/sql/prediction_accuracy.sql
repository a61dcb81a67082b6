SELECT source_id,
       CASE WHEN ahead >= 1200 THEN 1200 WHEN ahead >= 600 THEN 600 WHEN ahead >= 300 THEN 300 ELSE 0 END AS lead_from,
       count(*) AS forecast_count, avg(miss) AS mean_error_seconds, avg(abs(miss)) AS mean_abs_error_seconds,
       avg((abs(miss) <= 60)::INT) AS within_minute_share
FROM (SELECT r.source_id, v.observed_time - r.run_timestamp AS ahead, r.delay_seconds - v.delay_seconds AS miss
      FROM visit_reports r JOIN stop_visits v USING (trip_id, service_date, stop_sequence)
      WHERE v.observed_time <= v.reported_at)
WHERE ahead > 0 GROUP BY ALL
