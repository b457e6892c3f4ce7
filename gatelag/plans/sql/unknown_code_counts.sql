SELECT column_name, coalesce(sent, 'NAN') AS code, count(*) AS flights, count(*) FILTER (sole_fault) AS recoverable
FROM (SELECT unnest(['airline', 'origin_airport', 'destination_airport']) AS column_name,
             unnest([airline, origin_airport, destination_airport]) AS sent,
             unnest([unknown_airline, unknown_origin, unknown_destination]) AS is_unknown,
             cancelled = 0 AND diverted = 0
                 AND unknown_airline::INT + unknown_origin::INT + unknown_destination::INT = 1 AS sole_fault
      FROM received_flights)
WHERE is_unknown GROUP BY ALL
