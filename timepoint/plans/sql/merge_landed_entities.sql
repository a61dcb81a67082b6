WITH chosen AS (
    SELECT * FROM delivered_documents
    WHERE delivery_id IN (SELECT delivery_id FROM validate_landed_files WHERE is_chosen)
)
SELECT *, NULL::BIGINT AS delivery_id FROM stream_entities ANTI JOIN chosen USING (feed, source_file)
UNION ALL
SELECT feed, source_file, entity_position::INT, feed_timestamp, e ->> '$.id',
       e ->> ('$.' || payload || '.trip.trip_id'), e ->> ('$.' || payload || '.vehicle.id'),
       coalesce(json_array_length(e, '$.' || payload || '.stop_time_update'), 0)::BIGINT, delivery_id
FROM (SELECT *, unnest(entities) AS e, generate_subscripts(entities, 1) AS entity_position FROM chosen)
