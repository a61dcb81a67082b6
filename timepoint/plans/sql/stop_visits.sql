SELECT trip_id, service_date, stop_sequence, route_id, direction_id, stop_id, source_id, vehicle_id,
       delay_seconds, observed_time, run_timestamp AS reported_at, report_count
FROM visit_reports WHERE recency = 1
