SELECT origin_airport, destination_airport, o.name AS origin_name, d.name AS destination_name, avg(arrival_delay) AS mean_delay,
       avg(arrival_delay) - (SELECT avg(arrival_delay) FROM valid_flights WHERE late = 1) AS excess_delay
FROM valid_flights JOIN ports o ON o.code = origin_airport JOIN ports d ON d.code = destination_airport
WHERE arrival_delay > 0 GROUP BY 1, 2, 3, 4 ORDER BY mean_delay DESC, origin_airport, destination_airport LIMIT 1
