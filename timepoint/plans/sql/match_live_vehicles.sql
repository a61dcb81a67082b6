SELECT request_number, source_id, entity_position, vehicle_id, route_id,
       count(*) OVER (PARTITION BY request_number) AS match_count
FROM live_vehicles
JOIN (VALUES (1, 'x'), (2, '_1'), (3, '')) requests(request_number, wanted)
  ON contains(lower(coalesce(route_id, '')), wanted)
