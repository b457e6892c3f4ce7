SELECT reason, count(*) AS flights, round_even(100 * sum(arrival_delay) / count(*), 0) / 100 AS mean_delay
FROM valid_flights WHERE late = 1 GROUP BY reason
