WITH runs AS (
    SELECT route_id, count(*) AS n, count(*) FILTER (delay_seconds <= 300) AS k
    FROM stop_visits GROUP BY route_id, trip_id, service_date
), margins AS (
    SELECT route_id, sum(n)::BIGINT AS visit_count, count(*) AS run_count, p AS on_time_share,
           sqrt(count(*) / nullif(count(*) - 1, 0) * sum((k - p * n) ^ 2)) / sum(n) AS standard_error
    FROM (SELECT *, sum(k) OVER (PARTITION BY route_id) / sum(n) OVER (PARTITION BY route_id) AS p FROM runs)
    GROUP BY route_id, p
)
SELECT *, if(run_count > 1, greatest(0, on_time_share - 1.96 * standard_error), NULL) AS share_low,
       if(run_count > 1, least(1, on_time_share + 1.96 * standard_error), NULL) AS share_high
FROM margins
