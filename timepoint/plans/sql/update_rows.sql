-- One flat row per stop update.
SELECT * EXCLUDE (u), u.stop_sequence AS stop_sequence, u.stop_id AS stop_id,
       u.arrival.delay AS arrival_delay, u.departure.delay AS departure_delay,
       coalesce(arrival_delay, departure_delay) AS delay_seconds,
       CASE WHEN regexp_full_match(u.arrival."time", ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(u.arrival."time" AS BIGINT) END AS arrival_epoch,
       CASE WHEN regexp_full_match(u.departure."time", ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(u.departure."time" AS BIGINT) END AS departure_epoch,
       if(u.arrival."time" IS NULL, departure_epoch, arrival_epoch) AS reported_time,
       coalesce(route_id IS NOT NULL AND trip_id IS NOT NULL
                AND delay_seconds > -3600 AND delay_seconds < 10800, false) AS is_usable
FROM (SELECT * EXCLUDE (updates), unnest(updates) AS u,
             generate_subscripts(updates, 1)::INT AS update_position
      FROM trip_rows)
