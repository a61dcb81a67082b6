SELECT stop_id, row_number() OVER (PARTITION BY stop_id
                                   ORDER BY predicted_time, source_id, entity_position, update_position)
           AS board_position,
       source_id, trip_id, route_id, predicted_time, delay_seconds AS delay_sec,
       CASE WHEN predicted_time - 1775230200 <= 30 THEN 'Due'
            ELSE round((predicted_time - 1775230200) / 60)::BIGINT || ' min' END AS eta_label,
       CASE WHEN abs(delay_seconds::BIGINT) < 60 THEN 'On time'
            ELSE round(abs(delay_seconds / 60))::BIGINT || if(delay_seconds > 0, ' min late', ' min early')
       END AS delay_label
FROM (SELECT *, CASE WHEN arrival_epoch > 0 THEN arrival_epoch
                     WHEN departure_epoch > 0 THEN departure_epoch END AS predicted_time
      FROM update_rows WHERE is_live AND stop_id IS NOT NULL)
WHERE predicted_time IS NULL OR predicted_time >= if(feed_timestamp > 0, feed_timestamp, 1775230200) - 60
