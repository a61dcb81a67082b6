WITH sighted AS (
    SELECT *, run_timestamp - lag(run_timestamp) OVER (PARTITION BY route_id ORDER BY run_timestamp) AS quiet
    FROM update_rows WHERE is_usable AND delay_seconds > 300
), numbered AS (
    SELECT *, count(*) FILTER (quiet >= 600) OVER (PARTITION BY route_id ORDER BY run_timestamp) AS alert
    FROM sighted
)
SELECT route_id, min(run_timestamp) AS alert_start, max(run_timestamp) AS alert_end, count(*) AS sightings,
       count(DISTINCT trip_id) AS trip_count, max(delay_seconds) AS max_delay_seconds
FROM numbered GROUP BY route_id, alert
