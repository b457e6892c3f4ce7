SELECT departure_delay, arrival_delay,
       CASE WHEN departure_delay > 15 AND late = 1 THEN 'Salida y llegada retrasadas'
            WHEN departure_delay > 15 THEN 'Salida retrasada, llegada a tiempo'
            WHEN late = 1 THEN 'Salida a tiempo, llegada retrasada' ELSE 'Salida y llegada a tiempo' END AS status,
       count(*) AS flights
FROM valid_flights WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL
