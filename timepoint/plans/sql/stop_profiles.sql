SELECT stop_id, stop_name, stop_lat, stop_lon,
       list({day_type: day_type, hour_bucket: hour_bucket, score_1_to_5: score_1_to_5, pct_on_time: pct_on_time,
             avg_delay_minutes: avg_delay_minutes, delay_stddev_minutes: delay_stddev_minutes,
             sample_size: sample_size} ORDER BY day_type, hour_bucket) AS reliability
FROM stop_scores WHERE stop_id IS NOT NULL GROUP BY ALL
