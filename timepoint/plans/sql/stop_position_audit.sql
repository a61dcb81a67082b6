WITH calling AS (
    SELECT v.stop_id, (floor(latitude * 8192) + 0.5) / 8192 AS lat, (floor(longitude * 8192) + 0.5) / 8192 AS lon
    FROM vehicle_tracks f JOIN stop_visits v USING (trip_id, service_date)
    WHERE fix_time BETWEEN observed_time AND observed_time + 20
    QUALIFY row_number() OVER (PARTITION BY f.source_id, f.vehicle_id, fix_time
                               ORDER BY observed_time DESC, stop_sequence DESC) = 1
), listed AS (
    SELECT stop_id, stop_name, stop_lat, stop_lon
    FROM stop_details WHERE schedule_version = (SELECT max(schedule_version) FROM stops)
)
SELECT *, CASE WHEN abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
               THEN 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(seen_lat - stop_lat) / 2), 2)
                    + cos(radians(stop_lat)) * cos(radians(seen_lat)) * pow(sin(radians(seen_lon - stop_lon) / 2), 2))))
          END AS offset_metres,
       coalesce(offset_metres > 200, true) AS needs_review
FROM (SELECT stop_id, count(*) AS fix_count, quantile_disc(lat, 0.5) AS seen_lat, quantile_disc(lon, 0.5) AS seen_lon
      FROM calling WHERE stop_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3)
LEFT JOIN listed USING (stop_id)
