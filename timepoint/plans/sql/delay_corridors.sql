WITH RECURSIVE slow AS (
    SELECT from_stop_id AS a, to_stop_id AS b FROM segment_delays WHERE hop_count >= 5 AND avg_gain_seconds >= 30
), both_ways AS (
    SELECT a, b FROM slow UNION SELECT b, a FROM slow
), linked(stop_id, other) AS (
    SELECT a, a FROM both_ways UNION SELECT stop_id, b FROM linked JOIN both_ways ON a = other
)
SELECT stop_id, min(other) AS corridor_id, count(DISTINCT other) AS corridor_stops, count(b) AS corridor_segments
FROM linked LEFT JOIN slow ON a = other GROUP BY ALL
