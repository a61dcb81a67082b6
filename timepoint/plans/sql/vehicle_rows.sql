-- One flat row per entity of the vehicle feed.
SELECT p.* EXCLUDE (entity_count, payload_count), entity_position::INT AS entity_position,
       e.id AS entity_id, e.vehicle IS NOT NULL AS has_payload, e.vehicle.vehicle.id AS vehicle_id,
       e.vehicle.trip.trip_id AS trip_id, e.vehicle.trip.route_id AS route_id,
       e.vehicle.trip.start_date AS start_date,
       e.vehicle."position".latitude AS latitude, e.vehicle."position".longitude AS longitude,
       e.vehicle."position".bearing AS bearing, e.vehicle."position".speed AS speed,
       CASE WHEN regexp_full_match(e.vehicle."timestamp", ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(e.vehicle."timestamp" AS BIGINT) END AS fix_time,
       CASE WHEN regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
            THEN try_strptime(start_date, '%Y%m%d')::DATE END AS service_date
FROM (SELECT source_file, unnest(entity) AS e, generate_subscripts(entity, 1) AS entity_position
      FROM vehicle_snapshots) s
JOIN polls p ON p.feed = 'vehicle_positions' AND p.source_file = s.source_file
