WITH counted AS (
    SELECT feed, source_file, count(DISTINCT trip_id) AS trip_count FROM stream_entities GROUP BY ALL
)
SELECT feed, source_id, source_file, run_timestamp, if(feed_timestamp > 0, feed_timestamp, NULL) AS feed_timestamp,
       payload_count AS live_entities, coalesce(trip_count, 0) AS live_trips
FROM polls LEFT JOIN counted USING (feed, source_file) WHERE is_live
