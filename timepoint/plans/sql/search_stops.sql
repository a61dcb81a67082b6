SELECT request_number, row_number() OVER (PARTITION BY request_number ORDER BY stop_id)::INT AS row_position, s.*
FROM (SELECT DISTINCT stop_id, stop_name, stop_lat, stop_lon FROM stop_scores) s
JOIN (VALUES (1, 'cross'), (2, 'ó'), (3, '%'), (4, '')) requests(request_number, wanted)
  ON contains(lower(coalesce(stop_name, '')), wanted)
QUALIFY row_position <= 20
