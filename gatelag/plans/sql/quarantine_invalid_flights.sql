SELECT month, day, coalesce(airline, 'NAN') AS airline, flight_number, coalesce(origin_airport, 'NAN') AS origin_airport,
       coalesce(destination_airport, 'NAN') AS destination_airport, scheduled_departure,
       cancelled <> 0 AS is_cancelled, diverted <> 0 AS is_diverted, unknown_airline, unknown_origin, unknown_destination
FROM received_flights WHERE NOT is_valid
