WITH runs AS (
    SELECT *, bool_or(state = 'CANCELED') OVER (PARTITION BY trip_id, service_date) AS was_cancelled
    FROM trip_rows WHERE trip_id IS NOT NULL AND service_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, service_date
                               ORDER BY run_timestamp DESC, source_id DESC, entity_position DESC) = 1
)
SELECT route_id, CASE isodow(service_date) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END AS day_type,
       count(*) AS run_count, count(*) FILTER (state = 'CANCELED') AS cancelled_runs,
       count(*) FILTER (state = 'ADDED') AS added_runs,
       count(*) FILTER (was_cancelled AND coalesce(state, '') <> 'CANCELED') AS reinstated_runs,
       cancelled_runs / run_count AS cancellation_rate
FROM runs WHERE route_id IS NOT NULL GROUP BY route_id, day_type
