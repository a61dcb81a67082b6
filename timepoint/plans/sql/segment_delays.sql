SELECT from_stop_id, to_stop_id, count(*) AS hop_count, avg(gain) AS avg_gain_seconds,
       count(*) FILTER (travel > 0) AS timed_hops,
       (list(travel ORDER BY travel) FILTER (travel > 0))[(timed_hops + 1) // 2] AS median_seconds,
       (list(travel ORDER BY travel) FILTER (travel > 0))[(9 * timed_hops + 9) // 10] AS p90_seconds
FROM (SELECT lag(stop_id) OVER run AS from_stop_id, stop_id AS to_stop_id,
             delay_seconds - lag(delay_seconds) OVER run AS gain,
             observed_time - lag(observed_time) OVER run AS travel
      FROM stop_visits WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence))
WHERE from_stop_id <> to_stop_id GROUP BY from_stop_id, to_stop_id
