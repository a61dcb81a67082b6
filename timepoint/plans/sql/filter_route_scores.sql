SELECT request_number, s.* EXCLUDE (cancellation_rate, last_updated),
       count(*) OVER (PARTITION BY request_number) AS match_count
FROM route_scores s
JOIN (VALUES (1), (2), (3), (4)) requests(request_number)
  ON CASE request_number WHEN 1 THEN route_id = '1000_X1'
                         WHEN 2 THEN day_type = 'saturday' AND score_1_to_5 IS NOT NULL
                         WHEN 3 THEN day_type = 'weekday' AND hour_bucket = 'am_peak'
                         WHEN 4 THEN day_type = 'Weekday' END
