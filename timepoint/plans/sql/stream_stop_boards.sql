SELECT stop_id, coalesce(board_position, 0) AS board_position, stop_name, score_1_to_5, trip_id, route_id,
       predicted_time, eta_label, delay_label
FROM stop_reliability_now LEFT JOIN upcoming_arrivals USING (stop_id)
