SELECT airline, origin_airport, destination_airport, count(*) AS flights, avg(distance) AS mean_distance,
       median(scheduled_time) AS median_scheduled_time, median(scheduled_arrival::DOUBLE) AS median_scheduled_arrival
FROM valid_flights GROUP BY ALL
