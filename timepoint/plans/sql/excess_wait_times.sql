WITH gaps AS (
    SELECT route_id, direction_id, stop_id,
           observed_time - lag(observed_time) OVER (line ORDER BY observed_time) AS actual,
           planned_time - lag(planned_time) OVER (line ORDER BY planned_time) AS planned
    FROM (SELECT *, observed_time - delay_seconds AS planned_time FROM stop_visits)
    WHERE stop_id IS NOT NULL AND observed_time IS NOT NULL
    WINDOW line AS (PARTITION BY route_id, direction_id, stop_id)
), waits AS (
    SELECT route_id, direction_id, stop_id, count(actual) AS headway_count,
           sum(planned * planned) / (2 * sum(planned)) AS planned_wait_seconds,
           sum(actual * actual) / (2 * sum(actual)) AS actual_wait_seconds
    FROM (SELECT * REPLACE (if(actual <= 3600, actual, NULL) AS actual, if(planned <= 3600, planned, NULL) AS planned)
          FROM gaps)
    GROUP BY ALL HAVING count(actual) >= 5 AND count(planned) >= 5 AND sum(actual) > 0 AND sum(planned) > 0
)
SELECT *, actual_wait_seconds - planned_wait_seconds AS excess_wait_seconds FROM waits
