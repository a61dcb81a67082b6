-- One flat row per entity of the trip feed.
SELECT p.* EXCLUDE (entity_count, payload_count), entity_position::INT AS entity_position,
       e.id AS entity_id, e.trip_update IS NOT NULL AS has_payload,
       e.trip_update.trip.trip_id AS trip_id, e.trip_update.trip.route_id AS route_id,
       e.trip_update.trip.start_date AS start_date, e.trip_update.trip.direction_id AS direction_id,
       e.trip_update.trip.schedule_relationship AS state, e.trip_update.vehicle.id AS vehicle_id,
       coalesce(e.trip_update.stop_time_update, []) AS updates,
       coalesce(updates[1].arrival.delay, updates[1].departure.delay) AS first_delay,
       CASE WHEN regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
            THEN try_strptime(start_date, '%Y%m%d')::DATE END AS service_date
FROM (SELECT source_file, unnest(entity) AS e, generate_subscripts(entity, 1) AS entity_position
      FROM trip_snapshots) s
JOIN polls p ON p.feed = 'trip_updates' AND p.source_file = s.source_file
