SELECT source_file, entity_position, first_delay AS delay_seconds,
       'route=' || coalesce(nullif(route_id, ''), 'UNKNOWN_ROUTE')
       || ' trip=' || coalesce(nullif(trip_id, ''), 'UNKNOWN_TRIP')
       || CASE WHEN len(updates) = 0 THEN ': no stop-level updates'
               ELSE ' next_stop=' || coalesce(nullif(updates[1].stop_id, ''), 'UNKNOWN_STOP') || ' delay='
                    || coalesce(if(first_delay < 0, '-', '') || abs(first_delay::BIGINT) // 60 || 'm'
                                || abs(first_delay::BIGINT) % 60 || 's', 'n/a') END AS summary
FROM trip_rows WHERE has_payload
