SELECT source_id, entity_position, entity_id, vehicle_id, trip_id, v.route_id, latitude, longitude,
       score_1_to_5, pct_on_time, avg_delay_minutes,
       CASE WHEN score_1_to_5 IS NULL THEN 'gray' WHEN score_1_to_5 >= 4 THEN 'green'
            WHEN score_1_to_5 >= 3 THEN 'lime' WHEN score_1_to_5 >= 2 THEN 'amber' ELSE 'red' END AS score_band,
       coalesce(printf('%.1f', score_1_to_5), 'No data') AS score_label
FROM live_vehicles v
LEFT JOIN route_scores s ON s.route_id = v.route_id AND day_type = 'weekday' AND hour_bucket = 'pm_peak'
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
