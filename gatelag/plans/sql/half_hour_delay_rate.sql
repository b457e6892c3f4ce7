SELECT arr_minute_of_day // 30 * 30 AS start_minute, printf('%02d:%02d', start_minute // 60, start_minute % 60) AS clock,
       count(*) AS flights, 100 * sum(late) / count(*) AS pct_delayed
FROM valid_flights WHERE arrival_delay IS NOT NULL AND scheduled_arrival IS NOT NULL GROUP BY start_minute
