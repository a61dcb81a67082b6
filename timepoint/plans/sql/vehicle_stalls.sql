SELECT source_id, vehicle_id, min(fix_time) AS stall_start, max(fix_time) AS stall_end, count(*) AS fix_count,
       first(latitude ORDER BY fix_time) AS latitude, first(longitude ORDER BY fix_time) AS longitude,
       first(trip_id ORDER BY fix_time) AS trip_id
FROM (SELECT *, count(*) FILTER (step_metres > 30 OR step_seconds > 600)
                    OVER (PARTITION BY source_id, vehicle_id ORDER BY fix_time) AS moves
      FROM vehicle_tracks)
GROUP BY source_id, vehicle_id, moves HAVING stall_end - stall_start >= 300
