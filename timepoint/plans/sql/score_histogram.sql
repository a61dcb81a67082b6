SELECT score_1_to_5, count(*) AS bucket_count FROM route_scores WHERE score_1_to_5 IS NOT NULL GROUP BY ALL
