SELECT month, day, count(*) AS flights, coalesce(sum(arrival_delay), 0) AS delay_minutes FROM valid_flights GROUP BY month, day
