SELECT side, airline, name AS airline_name, avg(delay) AS mean_delay, avg(avg(delay)) OVER (PARTITION BY side) AS mean_of_airlines
FROM (SELECT airline, unnest(['departure', 'arrival']) AS side, unnest([departure_delay, arrival_delay]) AS delay FROM valid_flights)
JOIN carriers ON code = airline
WHERE delay > 15 GROUP BY side, airline, name
QUALIFY row_number() OVER (PARTITION BY side ORDER BY avg(delay) DESC, airline) = 1
