SELECT route_id, service_date, count(DISTINCT trip_id) AS run_count, count(DISTINCT service_id) AS service_count
FROM planned_runs GROUP BY ALL
