WITH history AS (
    SELECT origin_airport, destination_airport, dep_minute_of_day // 60 AS hour, count(*) AS n, avg(late) AS rate, avg(arrival_delay) AS mean
    FROM training_flights WHERE scheduled_departure IS NOT NULL GROUP BY ALL
)
SELECT leg_id, coalesce(n, 0) AS ruta_hora_n, coalesce(rate, (SELECT avg(rate) FROM history)) AS ruta_hora_rate,
       coalesce(mean, (SELECT avg(mean) FROM history)) AS ruta_hora_mean_arr
FROM (SELECT *, CASE WHEN scheduled_departure IS NOT NULL THEN least(greatest(scheduled_departure // 100, 0), 23) END AS hour
      FROM upcoming_flights)
LEFT JOIN history USING (origin_airport, destination_airport, hour)
