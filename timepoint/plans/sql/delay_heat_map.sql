SELECT floor(latitude * 128)::INT AS cell_y, floor(longitude * 64)::INT AS cell_x, count(*) AS fix_count,
       count(*) FILTER (delay_seconds > 300) AS late_count, count(DISTINCT (trip_id, service_date)) AS run_count,
       avg(delay_seconds) AS avg_delay_seconds
FROM (SELECT f.*, delay_seconds FROM vehicle_tracks f JOIN stop_visits v USING (trip_id, service_date)
      WHERE observed_time BETWEEN fix_time - 900 AND fix_time
      QUALIFY row_number() OVER (PARTITION BY f.source_id, f.vehicle_id, fix_time
                                 ORDER BY observed_time DESC, stop_sequence DESC) = 1)
GROUP BY ALL
