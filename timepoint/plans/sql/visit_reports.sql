-- Every report of a visit; `recency` is 1 for the last.
SELECT *, CASE WHEN reported_time BETWEEN run_timestamp - 86400 AND run_timestamp + 86400
               THEN reported_time END AS observed_time,
       count(*) OVER (PARTITION BY trip_id, service_date, stop_sequence) AS report_count,
       row_number() OVER (PARTITION BY trip_id, service_date, stop_sequence
                          ORDER BY run_timestamp DESC, source_id DESC, entity_position DESC,
                                   update_position DESC) AS recency
FROM update_rows
WHERE is_usable AND service_date IS NOT NULL AND stop_sequence IS NOT NULL
