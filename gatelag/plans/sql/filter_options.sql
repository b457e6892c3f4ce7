SELECT dimension, member, (row_number() OVER (PARTITION BY dimension ORDER BY number, member))::INT AS place
FROM (SELECT DISTINCT unnest(['month', 'weekday', 'period', 'airline', 'origin', 'destination']) AS dimension,
             unnest([month::VARCHAR, day_of_week::VARCHAR, period, c.name, o.name, d.name]) AS member,
             unnest([month, day_of_week, period_key]) AS number
      FROM valid_flights
      JOIN carriers c ON c.code = airline JOIN ports o ON o.code = origin_airport JOIN ports d ON d.code = destination_airport)
WHERE member IS NOT NULL
