SELECT side, (row_number() OVER (PARTITION BY side ORDER BY sum(late) / count(*) DESC, code))::INT AS place,
       code AS airport_code, name AS airport_name, count(*) AS flights, sum(late)::BIGINT AS delayed,
       100 * sum(late) / count(*) AS pct_delayed
FROM flight_sides JOIN ports USING (code) GROUP BY side, code, name HAVING count(*) >= 500 QUALIFY place <= 10
