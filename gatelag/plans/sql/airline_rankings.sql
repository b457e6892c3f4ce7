SELECT *, (row_number() OVER (ORDER BY pct_delayed DESC, airline))::INT AS place_by_pct,
       CASE WHEN mean_delay > 0 THEN (row_number() OVER (ORDER BY mean_delay DESC, airline))::INT END AS place_by_delay
FROM (SELECT airline, count(*) AS flights, 100 * sum(late) / count(*) AS pct_delayed,
             coalesce(avg(arrival_delay) FILTER (late = 1), 0) AS mean_delay FROM valid_flights GROUP BY airline)
