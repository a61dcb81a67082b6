SELECT feed, source_id, run_timestamp AS last_poll,
       lead(run_timestamp) OVER (PARTITION BY feed, source_id ORDER BY run_timestamp) AS next_poll,
       next_poll - last_poll AS gap_seconds
FROM polls QUALIFY gap_seconds > 600
