SELECT s.stop_id, s.stop_name, 'Weekday' AS day_label, 'PM Peak' AS bucket_label, score_1_to_5, pct_on_time,
       avg_delay_minutes, sample_size
FROM (SELECT DISTINCT stop_id, stop_name FROM stop_scores WHERE stop_id IS NOT NULL) s
LEFT JOIN stop_scores b ON b.stop_id = s.stop_id AND day_type = 'weekday' AND hour_bucket = 'pm_peak'
