SELECT airline, side, (row_number() OVER (PARTITION BY airline, side ORDER BY count(*) DESC, code))::INT AS place,
       code AS airport_code, name AS airport_name, count(*) AS flights
FROM flight_sides JOIN ports USING (code) GROUP BY airline, side, code, name QUALIFY place <= 5
