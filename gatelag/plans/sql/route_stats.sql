SELECT origin_airport, destination_airport, origin_airport || ' → ' || destination_airport AS route, count(*) AS flights,
       avg(distance) AS mean_distance, avg(arrival_delay) AS mean_delay, 100 * sum(late) / count(*) AS pct_delayed
FROM valid_flights WHERE distance IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 50
