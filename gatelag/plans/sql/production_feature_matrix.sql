SELECT split, late AS delayed, month, day_of_week, scheduled_departure, scheduled_arrival, scheduled_time, distance,
       coalesce((SELECT number FROM training_categories WHERE feature = 'airline' AND category = f.airline),
                (SELECT count(*) FROM training_categories WHERE feature = 'airline'))::INT AS airline_index,
       coalesce((SELECT number FROM training_categories WHERE feature = 'origin_airport' AND category = f.origin_airport),
                (SELECT count(*) FROM training_categories WHERE feature = 'origin_airport'))::INT AS origin_index,
       coalesce((SELECT number FROM training_categories WHERE feature = 'destination_airport' AND category = f.destination_airport),
                (SELECT count(*) FROM training_categories WHERE feature = 'destination_airport'))::INT AS destination_index,
       coalesce((SELECT number FROM training_categories WHERE feature = 'ruta' AND category = f.ruta),
                (SELECT count(*) FROM training_categories WHERE feature = 'ruta'))::INT AS ruta_index,
       (month - moments['month'][1]) / moments['month'][2] AS z_month,
       (day_of_week - moments['day_of_week'][1]) / moments['day_of_week'][2] AS z_day_of_week,
       (sin(pi() * dep_minute_of_day / 720) - moments['salida_sin'][1]) / moments['salida_sin'][2] AS z_salida_sin,
       (cos(pi() * dep_minute_of_day / 720) - moments['salida_cos'][1]) / moments['salida_cos'][2] AS z_salida_cos,
       (sin(pi() * arr_minute_of_day / 720) - moments['llegada_sin'][1]) / moments['llegada_sin'][2] AS z_llegada_sin,
       (cos(pi() * arr_minute_of_day / 720) - moments['llegada_cos'][1]) / moments['llegada_cos'][2] AS z_llegada_cos,
       (sin(pi() * month / 6) - moments['month_sin'][1]) / moments['month_sin'][2] AS z_month_sin,
       (cos(pi() * month / 6) - moments['month_cos'][1]) / moments['month_cos'][2] AS z_month_cos,
       (scheduled_time - moments['scheduled_time'][1]) / moments['scheduled_time'][2] AS z_scheduled_time,
       (distance - moments['distance'][1]) / moments['distance'][2] AS z_distance
FROM (SELECT *, (SELECT map_from_entries(list((feature, [mean, scale]))) FROM training_moments) AS moments
      FROM valid_flights WHERE split IS NOT NULL) f
