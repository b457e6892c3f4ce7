SELECT split, count(late) AS flights, count(*) FILTER (late = 1) AS delayed, avg(late) AS delay_rate
FROM (VALUES ('train'), ('valid')) sides(split) LEFT JOIN valid_flights USING (split) GROUP BY split
