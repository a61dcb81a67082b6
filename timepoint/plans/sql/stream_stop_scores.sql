SELECT * EXCLUDE (last_updated) FROM stop_scores
