SELECT route_id,
       row_number() OVER (PARTITION BY route_id ORDER BY on_time_share, avg_delay_seconds DESC, stop_id)::INT
           AS row_position,
       stop_id, sample_size, on_time_share, avg_delay_seconds
FROM (SELECT route_id, stop_id, count(*) AS sample_size,
             count(*) FILTER (delay_seconds <= 300) / count(*) AS on_time_share,
             sum(delay_seconds) / count(*) AS avg_delay_seconds
      FROM stop_events WHERE stop_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 30)
QUALIFY row_position <= 3
