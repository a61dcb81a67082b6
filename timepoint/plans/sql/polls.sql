-- The snapshots of both feeds, without their entities.
SELECT * EXCLUDE (made),
       CASE WHEN regexp_full_match(made, ' *[+-]?[0-9]+ *') THEN TRY_CAST(made AS BIGINT) END AS feed_timestamp,
       run_timestamp = max(run_timestamp) OVER (PARTITION BY feed, source_id) AS is_live
FROM (
    SELECT 'trip_updates' AS feed, source_file, source_id, run_timestamp, landed_at,
           header."timestamp" AS made, coalesce(len(entity), 0) AS entity_count,
           coalesce(len([e FOR e IN entity IF e.trip_update IS NOT NULL]), 0) AS payload_count
    FROM trip_snapshots
    UNION ALL
    SELECT 'vehicle_positions', source_file, source_id, run_timestamp, landed_at,
           header."timestamp", coalesce(len(entity), 0),
           coalesce(len([e FOR e IN entity IF e.vehicle IS NOT NULL]), 0)
    FROM vehicle_snapshots
)
