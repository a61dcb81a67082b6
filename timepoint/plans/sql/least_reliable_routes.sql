SELECT row_number() OVER (ORDER BY score_1_to_5, pct_on_time, route_id, day_type, hour_bucket)::INT AS row_position,
       * EXCLUDE (cancellation_rate, last_updated)
FROM route_scores WHERE score_1_to_5 IS NOT NULL QUALIFY row_position <= 10
