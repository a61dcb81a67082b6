-- The calls of every version, with their times as seconds.
SELECT * EXCLUDE (seconds), seconds[1] AS arrival_seconds, seconds[2] AS departure_seconds,
       schedule_version = max(schedule_version) OVER () AS is_current
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '(\s*[+-]?[0-9]+\s*:){2}\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(TRY_CAST(split_part(t, ':', 1) AS HUGEINT) * 3600
                           + TRY_CAST(split_part(t, ':', 2) AS HUGEINT) * 60
                           + TRY_CAST(split_part(t, ':', 3) AS HUGEINT) AS BIGINT) END
        FOR t IN [arrival_time, departure_time]] AS seconds
    FROM stop_times
)
