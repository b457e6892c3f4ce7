SELECT origin_airport, destination_airport, dep_minute_of_day // 60 AS hora_salida, count(*) AS flights,
       sum(late)::BIGINT AS delayed, avg(late) AS delay_rate, avg(arrival_delay) AS mean_arrival_delay
FROM valid_flights WHERE scheduled_departure IS NOT NULL GROUP BY ALL
