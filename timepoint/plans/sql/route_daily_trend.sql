SELECT d.route_id, d.service_date, count(*) FILTER (v.service_date = d.service_date) AS visit_count,
       avg((delay_seconds <= 300)::INT) FILTER (v.service_date = d.service_date) AS on_time_share,
       avg(delay_seconds) FILTER (v.service_date = d.service_date) AS avg_delay_seconds,
       count(*) AS visit_count_7d, avg((delay_seconds <= 300)::INT) AS on_time_share_7d
FROM (SELECT DISTINCT route_id, service_date FROM stop_visits) d
JOIN stop_visits v ON v.route_id = d.route_id AND v.service_date BETWEEN d.service_date - 6 AND d.service_date
GROUP BY ALL
