WITH daily AS (
    SELECT route_id, service_date, count(*) AS visit_count, quantile_disc(delay_seconds, 0.5) AS day_median
    FROM stop_visits GROUP BY ALL
), usual AS (
    SELECT *, quantile_disc(day_median, 0.5) OVER (PARTITION BY route_id) AS usual_median FROM daily
)
SELECT *, quantile_disc(abs(day_median - usual_median), 0.5) OVER (PARTITION BY route_id) AS usual_spread,
       count(*) OVER (PARTITION BY route_id) >= 5
           AND day_median - usual_median > greatest(4 * usual_spread, 60) AS is_unusual
FROM usual
