SELECT origin_airport, destination_airport, dep_minute_of_day // 30 * 30 AS bucket_30_salida,
       arr_minute_of_day // 30 * 30 AS bucket_30_llegada, scheduled_time, departure_delay, km AS distancia_hav,
       km / nullif(scheduled_time + 0.001, 0) AS dist_t_p, abs(departure_delay) AS abs_dep_delay
FROM placed_flights
