WITH reported AS (
    SELECT DISTINCT DATE '1970-01-01' + (run_timestamp // 86400)::INT AS poll_date, trip_id FROM trip_rows
)
SELECT poll_date, schedule_version, trip_count, known_trips, known_trips / trip_count AS known_share,
       known_trips = max(known_trips) OVER (PARTITION BY poll_date) AS is_best
FROM (SELECT poll_date, schedule_version, count(DISTINCT trip_id) AS known_trips
      FROM reported JOIN trips USING (trip_id) GROUP BY ALL)
JOIN (SELECT poll_date, count(trip_id) AS trip_count FROM reported GROUP BY ALL) USING (poll_date)
