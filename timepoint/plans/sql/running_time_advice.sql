WITH moves AS (
    SELECT route_id, lag(stop_id) OVER run AS from_stop_id, stop_id AS to_stop_id,
           delay_seconds - lag(delay_seconds) OVER run AS gain,
           timezone('Europe/Dublin', to_timestamp(observed_time - delay_seconds)) AS clock
    FROM stop_visits WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence)
), measured AS (
    SELECT route_id, from_stop_id, to_stop_id,
           CASE isodow(clock) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END AS day_type,
           CASE WHEN hour(clock) BETWEEN 7 AND 9 THEN 'am_peak' WHEN hour(clock) BETWEEN 10 AND 15 THEN 'midday'
                WHEN hour(clock) BETWEEN 16 AND 18 THEN 'pm_peak' WHEN hour(clock) BETWEEN 19 AND 22 THEN 'evening'
                ELSE 'night' END AS hour_bucket,
           count(*) AS hop_count, quantile_disc(gain, 0.5) AS median_gain_seconds
    FROM moves WHERE from_stop_id <> to_stop_id AND clock IS NOT NULL GROUP BY ALL
    HAVING hop_count >= 10 AND (quantile_disc(gain, 0.25) >= 30 OR quantile_disc(gain, 0.75) <= -30)
)
SELECT *, round(median_gain_seconds / 30)::INT * 30 AS change_seconds FROM measured
