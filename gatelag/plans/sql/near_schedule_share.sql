SELECT count(*) AS flights, count(*) FILTER (arrival_delay BETWEEN -15 AND 15) AS near_schedule,
       100 * near_schedule / nullif(count(*), 0) AS pct_near_schedule
FROM valid_flights WHERE arrival_delay BETWEEN -20 AND 300
