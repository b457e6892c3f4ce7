SELECT count(*) AS routes, nullif(corr(miles, rate), 'NaN') AS correlation
FROM (SELECT avg(distance) AS miles, avg(late) AS rate FROM valid_flights
      WHERE distance IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY origin_airport, destination_airport HAVING count(*) >= 50)
