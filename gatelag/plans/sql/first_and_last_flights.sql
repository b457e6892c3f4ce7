WITH numbered AS (
    SELECT row_number() OVER (ORDER BY month, day, scheduled_departure NULLS LAST, airline, origin_airport,
                                       destination_airport, arrival_delay NULLS LAST) AS position,
           greatest(count(*) OVER () - 5, 0) AS before_tail,
           month, day, scheduled_departure, airline, origin_airport, destination_airport, arrival_delay
    FROM valid_flights
)
SELECT 'head' AS side, position::INT AS place, * EXCLUDE (position, before_tail) FROM numbered WHERE position <= 15
UNION ALL
SELECT 'tail', (position - before_tail)::INT, * EXCLUDE (position, before_tail) FROM numbered WHERE position > before_tail
