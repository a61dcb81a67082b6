SELECT sort_column, is_ascending,
       row_number() OVER (PARTITION BY sort_column, is_ascending
                          ORDER BY if(is_ascending, sorted, -sorted) NULLS LAST, route_id) AS row_position,
       route_id, score_1_to_5, pct_on_time, avg_delay_minutes, sample_size
FROM (
    SELECT *, unnest(['route_id', 'score_1_to_5', 'pct_on_time', 'avg_delay_minutes', 'sample_size']) AS sort_column,
           unnest([route_rank, score_1_to_5, pct_on_time, avg_delay_minutes, sample_size]) AS sorted
    FROM (SELECT *, rank() OVER (ORDER BY route_id) AS route_rank, unnest([true, false]) AS is_ascending
          FROM route_scores
          WHERE day_type = 'weekday' AND hour_bucket = 'pm_peak' AND contains(lower(route_id), 'x'))
)
