SELECT month, day, day_of_week, airline, origin_airport, destination_airport, scheduled_departure, departure_time,
       departure_delay, scheduled_time, distance, scheduled_arrival, arrival_time, arrival_delay, c.name AS airline_name,
       o.name AS origen_aeropuerto, o.city AS origen_ciudad, o.state AS origen_estado, o.lat AS origen_lat, o.lon AS origen_lon,
       d.name AS dest_aeropuerto, d.city AS dest_ciudad, d.state AS dest_estado, d.lat AS dest_lat, d.lon AS dest_lon,
       reason AS motivo_retraso, (CASE WHEN arrival_delay <= 0 THEN 0 ELSE len(cause_names) END)::INT AS cantidad_causas,
       late AS retrasado_llegada, coalesce(departure_delay > 15, false)::INT AS retrasado_salida,
       dep_minute_of_day // 60 AS hora_salida, arr_minute_of_day // 60 AS hora_llegada,
       dep_minute_of_day % 60 AS min_salida, arr_minute_of_day % 60 AS min_llegada,
       dep_minute_of_day AS minuto_dia_salida, arr_minute_of_day AS minuto_dia_llegada,
       round(sin(pi() * dep_minute_of_day / 720), 9) + 0 AS salida_sin,
       round(cos(pi() * dep_minute_of_day / 720), 9) + 0 AS salida_cos,
       round(sin(pi() * arr_minute_of_day / 720), 9) + 0 AS llegada_sin,
       round(cos(pi() * arr_minute_of_day / 720), 9) + 0 AS llegada_cos,
       ['Madrugada', 'Mañana', 'Tarde', 'Noche'][dep_minute_of_day // 360 + 1] AS periodo_salida, period AS periodo_llegada
FROM valid_flights
JOIN carriers c ON c.code = airline JOIN ports o ON o.code = origin_airport JOIN ports d ON d.code = destination_airport
