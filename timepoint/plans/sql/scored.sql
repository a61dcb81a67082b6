-- The metrics and score of each row of `groups`, which has a list of `delays` and `threshold_seconds`.
SELECT * EXCLUDE (delays, n, k, total, spread, points, bonus), n::BIGINT AS sample_size, k::BIGINT AS on_time_count,
       k / n AS on_time_share, total / n AS avg_delay_seconds,
       CASE WHEN n >= 30 THEN greatest(1, points + bonus)::DOUBLE END AS score_1_to_5,
       (2000 * k + n) // (2 * n) / 10 AS pct_on_time,
       sign(total) * ((10 * abs(total) + 3 * n) // (6 * n)) / 100 AS avg_delay_minutes,
       floor(sqrt(25 * spread / nullif(9 * n * (n - 1), 0)) + 0.5) / 100 AS delay_stddev_minutes
FROM (
    SELECT *, len(delays)::HUGEINT AS n, len([d FOR d IN delays IF d <= threshold_seconds]) AS k,
           list_sum(delays) AS total, n * list_sum([d * d FOR d IN delays]) - total * total AS spread,
           CASE WHEN 100 * k >= 90 * n THEN 4 WHEN 100 * k >= 75 * n THEN 3
                WHEN 100 * k >= 60 * n THEN 2 WHEN 100 * k >= 40 * n THEN 1 ELSE 0 END AS points,
           if(spread < 300 * 300 * n * (n - 1), 0.5, 0) AS bonus
    FROM groups
)
