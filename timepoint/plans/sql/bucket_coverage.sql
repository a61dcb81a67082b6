SELECT day_type, hour_bucket, count(*) AS event_count,
       row_number() OVER (ORDER BY day_type, hour_bucket)::INT AS row_position
FROM stop_events GROUP BY day_type, hour_bucket
