WITH counted AS (
    SELECT *, avg(known) OVER () AS g,
           count(known) OVER (PARTITION BY airline) AS air_n, count(nullif(known, 0)) OVER (PARTITION BY airline) AS air_d,
           count(known) OVER (PARTITION BY destination_airport) AS des_n, count(nullif(known, 0)) OVER (PARTITION BY destination_airport) AS des_d,
           count(known) OVER (PARTITION BY origin_airport) AS ori_n, count(nullif(known, 0)) OVER (PARTITION BY origin_airport) AS ori_d,
           count(known) OVER (PARTITION BY ruta) AS ruta_n, count(nullif(known, 0)) OVER (PARTITION BY ruta) AS ruta_d,
           count(known + 0 * dep_minute_of_day) OVER (PARTITION BY ruta, dep_minute_of_day // 60) AS ruta_hora_n,
           count(nullif(known, 0) + 0 * dep_minute_of_day) OVER (PARTITION BY ruta, dep_minute_of_day // 60) AS ruta_hora_d
    FROM (SELECT split, airline, origin_airport, destination_airport, ruta, late, month, day_of_week, dep_minute_of_day, km,
                 CASE WHEN split = 'train' THEN late END AS known FROM placed_flights WHERE split IS NOT NULL)
)
SELECT split, airline, origin_airport, destination_airport, late AS delayed, month, day_of_week,
       coalesce(round(sin(pi() * dep_minute_of_day / 720), 9) + 0, 0) AS salida_sin,
       coalesce(round(cos(pi() * dep_minute_of_day / 720), 9) + 0, 0) AS salida_cos,
       round(sin(pi() * month / 6), 9) + 0 AS month_sin, round(cos(pi() * month / 6), 9) + 0 AS month_cos,
       coalesce(km, 0) AS distancia_hav, coalesce(dep_minute_of_day, 0) AS minuto_dia_salida,
       coalesce(dep_minute_of_day // 60, 0) AS hora_salida,
       (air_d + 200 * g) / (air_n + 200) AS airline_te,
       (ori_d + 200 * g) / (ori_n + 200) AS origin_airport_te,
       (des_d + 200 * g) / (des_n + 200) AS destination_airport_te,
       (ruta_d + 200 * g) / (ruta_n + 200) AS ruta_te,
       (air_d + 20 * g) / (air_n + 20) AS air_rate, air_n,
       (des_d + 20 * g) / (des_n + 20) AS des_rate, des_n,
       (ori_d + 20 * g) / (ori_n + 20) AS ori_rate, ori_n,
       (ruta_d + 20 * g) / (ruta_n + 20) AS ruta_rate, ruta_n,
       (ruta_hora_d + 20 * g) / (ruta_hora_n + 20) AS ruta_hora_rate, ruta_hora_n
FROM counted
