SELECT route_id, direction_id, count(*) AS visit_count,
       if(var_pop(x) > 0, regr_intercept(y, x), NULL) AS start_delay_seconds,
       if(var_pop(x) > 0, regr_slope(y, x), NULL) AS gain_per_stop_seconds,
       if(var_pop(x) > 0 AND var_pop(y) > 0, corr(y, x) ^ 2, NULL) AS r_squared
FROM (SELECT *, delay_seconds AS y, rank() OVER (PARTITION BY trip_id, service_date ORDER BY stop_sequence) - 1 AS x
      FROM stop_visits)
GROUP BY route_id, direction_id
