SELECT * EXCLUDE (last_updated) REPLACE (coalesce(stop_id, '') AS stop_id, coalesce(stop_name, '') AS stop_name)
FROM stop_scores
