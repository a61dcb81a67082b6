SELECT route_id,
       CASE isodow(service_date) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END AS day_type,
       count(DISTINCT (trip_id, service_date)) AS run_count,
       count(DISTINCT (trip_id, service_date)) FILTER (delay_seconds < -60) AS early_runs,
       count(*) AS visit_count, count(*) FILTER (delay_seconds < -60) AS early_visits,
       avg((delay_seconds <= 300)::INT) AS on_time_share,
       avg((delay_seconds BETWEEN -60 AND 300)::INT) AS punctual_share
FROM stop_visits GROUP BY ALL
