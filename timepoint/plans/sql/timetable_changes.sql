WITH steps AS (
    SELECT schedule_version AS new_version, lag(schedule_version) OVER (ORDER BY schedule_version) AS old_version
    FROM (SELECT DISTINCT schedule_version FROM trips) QUALIFY old_version IS NOT NULL
), described AS (
    SELECT * FROM (SELECT schedule_version, trip_id,
                          list_sort(list(DISTINCT to_json([route_id, service_id])::TEXT)) AS assigned
                   FROM trips WHERE trip_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT schedule_version, trip_id,
                      list_sort(list(DISTINCT json_array(stop_sequence, stop_id, arrival_seconds)::TEXT)) AS calls
               FROM timed_stop_times GROUP BY ALL) USING (schedule_version, trip_id)
)
SELECT new_version AS schedule_version, trip_id,
       CASE WHEN a.assigned IS NULL THEN 'added' WHEN b.assigned IS NULL THEN 'withdrawn' ELSE 'changed' END
           AS change_type,
       a.assigned <> b.assigned AS assignment_changed,
       if(change_type = 'changed', coalesce(a.calls, []) <> coalesce(b.calls, []), NULL) AS calls_changed
FROM (SELECT * FROM described JOIN steps ON schedule_version = old_version) a
FULL JOIN (SELECT * FROM described JOIN steps ON schedule_version = new_version) b USING (new_version, trip_id)
WHERE change_type <> 'changed' OR assignment_changed OR calls_changed
