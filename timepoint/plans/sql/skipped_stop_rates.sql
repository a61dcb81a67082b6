WITH stated AS (
    SELECT *, unnest(updates) AS u, generate_subscripts(updates, 1) AS update_position
    FROM trip_rows WHERE route_id IS NOT NULL AND trip_id IS NOT NULL AND service_date IS NOT NULL
), last_reports AS (
    SELECT route_id, u.stop_id AS stop_id, u.schedule_relationship AS outcome
    FROM stated WHERE u.stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, service_date, u.stop_sequence
                               ORDER BY run_timestamp DESC, source_id DESC, entity_position DESC,
                                        update_position DESC) = 1
)
SELECT route_id, stop_id, count(*) AS visit_count, count(*) FILTER (outcome = 'SKIPPED') AS skipped_visits,
       skipped_visits / visit_count AS skip_rate
FROM last_reports WHERE stop_id IS NOT NULL GROUP BY route_id, stop_id
