SELECT leg_id, origin_airport || '_' || destination_airport AS ruta, coalesce(month, 0) AS month, coalesce(day_of_week, 0) AS day_of_week,
       coalesce(round(sin(pi() * minute / 720), 9) + 0, 0) AS salida_sin, coalesce(round(cos(pi() * minute / 720), 9) + 0, 0) AS salida_cos,
       coalesce(round(sin(pi() * month / 6), 9) + 0, 0) AS month_sin, coalesce(round(cos(pi() * month / 6), 9) + 0, 0) AS month_cos,
       coalesce(km, 0) AS distancia_hav, coalesce(minute, 0) AS minuto_dia_salida, coalesce(minute // 60, 0) AS hora_salida,
       coalesce(km, miles, 0) AS best_distance,
       CASE WHEN km IS NOT NULL THEN 'km' WHEN miles IS NOT NULL THEN 'mi' ELSE 'none' END AS distance_unit
FROM (SELECT *, CASE WHEN isfinite(distance) THEN distance END AS miles,
             CASE WHEN scheduled_departure IS NOT NULL THEN least(greatest(scheduled_departure // 100, 0), 23) * 60
                 + least((scheduled_departure % 100 + 100) % 100, 59) END AS minute,
             CASE WHEN isfinite(origen_lat + origen_lon + dest_lat + dest_lon) THEN 2 * 6371 * asin(sqrt(least(1,
                 sin(radians(dest_lat - origen_lat) / 2) ^ 2
                 + cos(radians(origen_lat)) * cos(radians(dest_lat)) * sin(radians(dest_lon - origen_lon) / 2) ^ 2))) END AS km
      FROM upcoming_flights)
