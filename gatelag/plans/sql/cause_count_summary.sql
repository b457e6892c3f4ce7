SELECT causes, flights, round_even(10000 * flights / sum(flights) OVER (), 0) / 100 AS pct, kind,
       (sum(flights) OVER (PARTITION BY kind))::BIGINT AS kind_flights
FROM (SELECT len(cause_names)::INT AS causes, count(*) AS flights, ['none', 'single', 'multiple'][least(causes, 2) + 1] AS kind
      FROM valid_flights WHERE arrival_delay > 0 GROUP BY causes)
