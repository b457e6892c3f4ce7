SELECT key_set, category, hora_salida, count(*) AS flights, sum(late)::BIGINT AS delayed, avg(late) AS raw_rate,
       (sum(late) + 20 * (SELECT avg(late) FROM training_flights)) / (count(*) + 20) AS smoothed_rate
FROM (SELECT late, unnest(['AIR', 'ORI', 'DES', 'RUTA', 'RUTA_HORA']) AS key_set,
             unnest([airline, origin_airport, destination_airport, ruta, ruta]) AS category,
             unnest([-1, -1, -1, -1, dep_minute_of_day // 60]) AS hora_salida
      FROM training_flights)
WHERE hora_salida IS NOT NULL GROUP BY key_set, category, hora_salida
