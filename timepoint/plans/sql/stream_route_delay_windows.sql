SELECT route_id, run_timestamp // 900 * 900 AS window_start, count(*) AS update_count,
       count(*) FILTER (delay_seconds <= 300) AS on_time_count, count(DISTINCT trip_id) AS trip_count,
       avg(delay_seconds) AS avg_delay_seconds, max(delay_seconds) AS max_delay_seconds
FROM update_rows WHERE is_usable AND landed_at <= to_timestamp(run_timestamp + 3600) GROUP BY ALL
