WITH placed AS (
    SELECT * FROM stop_scores
    WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0)
), pairs AS (
    SELECT a.stop_id, day_type, hour_bucket, a.score_1_to_5, b.stop_id AS better_stop_id,
           b.score_1_to_5 AS better_score,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(b.stop_lat - a.stop_lat) / 2) ^ 2
                                   + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
                                     * sin(radians(b.stop_lon - a.stop_lon) / 2) ^ 2))) AS distance_metres
    FROM placed a JOIN placed b USING (day_type, hour_bucket)
    WHERE b.score_1_to_5 > a.score_1_to_5 AND distance_metres <= 400
)
SELECT stop_id, day_type, hour_bucket, score_1_to_5, count(*) OVER own AS alternative_count, better_stop_id,
       better_score, distance_metres
FROM pairs WINDOW own AS (PARTITION BY stop_id, day_type, hour_bucket)
QUALIFY row_number() OVER (own ORDER BY better_score DESC, distance_metres, better_stop_id) = 1
