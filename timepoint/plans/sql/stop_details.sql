-- One row per stop and version.
SELECT * FROM stops
WHERE stop_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY schedule_version, stop_id ORDER BY stop_name, stop_lat, stop_lon) = 1
