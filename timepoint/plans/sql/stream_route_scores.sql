SELECT * EXCLUDE (last_updated) FROM route_scores
