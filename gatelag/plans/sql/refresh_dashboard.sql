SELECT dimension, member, count(*) AS flights, sum(late)::BIGINT AS delayed, 100 * sum(late) / count(*) AS pct_delayed,
       coalesce(avg(arrival_delay) FILTER (late = 1), 0) AS mean_delay
FROM (SELECT late, arrival_delay,
             unnest(['month', 'weekday', 'airline', 'origin', 'destination', 'period', 'all']) AS dimension,
             unnest([month::VARCHAR, day_of_week::VARCHAR, airline, origin_airport, destination_airport, period, 'all']) AS member
      FROM valid_flights WHERE month IN (6, 7, 8, 12) AND day_of_week BETWEEN 1 AND 5 AND period IN ('Tarde', 'Noche'))
GROUP BY dimension, member
