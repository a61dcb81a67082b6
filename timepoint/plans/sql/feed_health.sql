SELECT feed, source_id, DATE '1970-01-01' + (run_timestamp // 86400)::INT AS poll_date, count(*) AS polls,
       count(*) FILTER (entity_count = 0) AS empty_polls, count(*) FILTER (made IS NULL) AS undated_polls,
       count(*) FILTER (made = made_before) AS frozen_polls,
       count(*) FILTER (landed_at > to_timestamp(run_timestamp + 180)) AS late_files,
       max(run_timestamp - made) AS max_age_seconds
FROM (SELECT *, if(feed_timestamp > 0, feed_timestamp, NULL) AS made,
             lag(feed_timestamp) OVER (PARTITION BY feed, source_id ORDER BY run_timestamp) AS made_before
      FROM polls)
GROUP BY ALL
