SELECT airline, name AS airline_name, airline || ' - ' || name AS full_label, count(*) AS flights, sum(late)::BIGINT AS delayed,
       sum(1 - late)::BIGINT AS on_time, 100 * sum(late) / count(*) AS pct_delayed,
       (row_number() OVER (ORDER BY count(*) DESC, airline))::INT AS place
FROM valid_flights JOIN carriers ON code = airline GROUP BY airline, name
