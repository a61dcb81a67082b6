SELECT route_id, stop_id, count(*) AS visit_count, avg(dwell) AS avg_dwell_seconds,
       quantile_disc(dwell, 0.5) AS median_dwell_seconds, quantile_disc(dwell, 0.9) AS p90_dwell_seconds
FROM (SELECT *, CASE WHEN arrival_epoch > 0 AND departure_epoch > 0 THEN departure_epoch - arrival_epoch END AS dwell
      FROM visit_reports WHERE recency = 1 AND stop_id IS NOT NULL)
WHERE dwell BETWEEN 0 AND 3600 GROUP BY ALL
