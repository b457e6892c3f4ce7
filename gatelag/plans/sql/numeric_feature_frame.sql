SELECT leg_id, month, day_of_week,
       (CASE WHEN airline IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY u.airline NULLS LAST) - 1 END)::INT AS airline,
       (CASE WHEN origin_airport IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY u.origin_airport NULLS LAST) - 1 END)::INT AS origin_airport,
       (CASE WHEN destination_airport IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY u.destination_airport NULLS LAST) - 1 END)::INT AS destination_airport,
       scheduled_departure,
       if(isnan(origen_lat), NULL, origen_lat)::FLOAT AS origen_lat,
       if(isnan(origen_lon), NULL, origen_lon)::FLOAT AS origen_lon,
       if(isnan(dest_lat), NULL, dest_lat)::FLOAT AS dest_lat,
       if(isnan(dest_lon), NULL, dest_lon)::FLOAT AS dest_lon,
       if(isnan(distance), NULL, distance)::FLOAT AS distance
FROM upcoming_flights u
