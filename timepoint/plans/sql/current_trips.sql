SELECT * FROM trips QUALIFY schedule_version = max(schedule_version) OVER ()
