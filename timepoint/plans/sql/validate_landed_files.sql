SELECT delivery_id, source_file, feed,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'missing' WHEN document IS NULL THEN 'corrupt'
            WHEN len(entities) = 0 THEN 'empty' ELSE 'ok' END AS status,
       feed_timestamp, len(entities) AS entity_count,
       len([e FOR e IN entities IF json_type(e, '$.' || payload) = 'OBJECT']) AS payload_count,
       document IS NOT NULL AND row_number() OVER (
           PARTITION BY source_file, document IS NULL ORDER BY landed_at DESC, delivery_id DESC) = 1 AS is_chosen
FROM delivered_documents
