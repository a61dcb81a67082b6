WITH versions AS (
    SELECT schedule_version, row_number() OVER (ORDER BY schedule_version) AS place,
           lead(schedule_version) OVER (ORDER BY schedule_version) AS next_version
    FROM (SELECT DISTINCT schedule_version FROM stops)
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY stop_id, stop_name, stop_lat, stop_lon ORDER BY place) AS stretch
    FROM stop_details JOIN versions USING (schedule_version)
)
SELECT stop_id, min(schedule_version) AS valid_from, last(next_version ORDER BY place) AS valid_to,
       stop_name, stop_lat, stop_lon
FROM stretches GROUP BY stop_id, stop_name, stop_lat, stop_lon, stretch
