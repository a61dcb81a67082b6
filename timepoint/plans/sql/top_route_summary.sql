SELECT * EXCLUDE (avg_delay_minutes, delay_stddev_minutes) FROM most_reliable_routes WHERE row_position <= 5
