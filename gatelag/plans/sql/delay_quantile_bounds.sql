SELECT measure, count(*) AS flights, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.99) AS p99,
       p01 - 5 AS axis_low, p99 + 5 AS axis_high
FROM (SELECT unnest(['departure_delay', 'arrival_delay']) AS measure, unnest([departure_delay, arrival_delay]) AS x
      FROM valid_flights WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL)
GROUP BY measure
