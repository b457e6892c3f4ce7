SELECT destination_airport, name AS airport_name, city, state, lat AS latitude, lon AS longitude,
       count(*) AS flights, 100 * sum(late) / count(*) AS pct_delayed
FROM valid_flights JOIN ports ON code = destination_airport
WHERE city IS NOT NULL AND state IS NOT NULL AND isfinite(lat) AND isfinite(lon) GROUP BY ALL HAVING count(*) >= 500
