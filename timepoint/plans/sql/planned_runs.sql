-- Every trip with each of its services and each date on which that is active.
WITH ranges AS (
    SELECT *, try_strptime(start_date, '%Y%m%d') AS first_day, try_strptime(end_date, '%Y%m%d') AS last_day
    FROM calendar
    WHERE schedule_version = (SELECT max(schedule_version) FROM calendar)
      AND regexp_full_match(start_date || '-' || end_date, '[0-9]{8}-[0-9]{8}')
), exceptions AS (
    SELECT service_id, try_strptime(date, '%Y%m%d')::DATE AS service_date, exception_type
    FROM calendar_dates
    WHERE schedule_version = (SELECT max(schedule_version) FROM calendar_dates)
      AND regexp_full_match(date, '[0-9]{8}') AND service_date IS NOT NULL
), active AS (
    (SELECT service_id, service_date
     FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS service_date FROM ranges)
     WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
     UNION SELECT service_id, service_date FROM exceptions WHERE exception_type = 1)
    EXCEPT SELECT service_id, service_date FROM exceptions WHERE exception_type = 2
)
SELECT DISTINCT route_id, trip_id, service_id, service_date
FROM current_trips JOIN active USING (service_id) WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
