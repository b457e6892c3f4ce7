SELECT count(*) AS flights, 100 * avg(unknown_airline::INT) AS pct_unknown_airline,
       100 * avg(unknown_origin::INT) AS pct_unknown_origin, 100 * avg(unknown_destination::INT) AS pct_unknown_destination,
       count(*) FILTER (is_valid) AS valid_flights, 100 * avg(is_valid::INT) AS pct_valid
FROM received_flights
