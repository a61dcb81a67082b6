SELECT feed, source_file, feed_timestamp, entity_count, payload_count,
       count(*) OVER (PARTITION BY feed) AS feed_snapshots
FROM polls
