-- The deliveries with their bodies read. Cells of the wrong type are beyond this statement.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND payload IS NOT NULL
               THEN body::JSON END AS document,
       document ->> '$.header.timestamp' AS made,
       CASE WHEN regexp_full_match(made, ' *[+-]?[0-9]+ *') THEN TRY_CAST(made AS BIGINT) END AS feed_timestamp,
       json_extract(document, '$.entity[*]') AS entities
FROM (SELECT *, CASE feed WHEN 'trip_updates' THEN 'trip_update' WHEN 'vehicle_positions' THEN 'vehicle' END AS payload
      FROM landed_files)
