WITH timed AS (
    SELECT *, observed_time - delay_seconds AS planned FROM stop_visits WHERE observed_time IS NOT NULL
), connections AS (
    SELECT a.stop_id, a.route_id, b.observed_time >= a.observed_time + 60 AS is_made
    FROM timed a
    JOIN timed b ON b.stop_id = a.stop_id AND b.route_id <> a.route_id AND b.planned - a.planned BETWEEN 120 AND 900
    QUALIFY row_number() OVER (PARTITION BY a.trip_id, a.service_date, a.stop_sequence
                               ORDER BY b.planned, b.trip_id, b.service_date, b.stop_sequence) = 1
)
SELECT stop_id, route_id, count(*) AS connection_count, count(*) FILTER (is_made) AS made_count,
       avg(is_made::INT) AS made_share
FROM connections GROUP BY ALL
