WITH cells AS (
    SELECT destination_airport, arr_minute_of_day // 60 AS hour, count(*) AS n, round_even(1000 * sum(late) / count(*), 0) / 10 AS rate
    FROM valid_flights WHERE arrival_delay IS NOT NULL AND scheduled_arrival IS NOT NULL GROUP BY 1, 2
),
busiest AS (
    SELECT destination_airport, sum(n)::BIGINT AS flights, map_from_entries(list((hour, rate))) AS pct
    FROM cells GROUP BY 1 ORDER BY flights DESC, destination_airport LIMIT 15
)
SELECT destination_airport, name AS airport_name, flights,
       coalesce(pct[0], 0) AS h00, coalesce(pct[1], 0) AS h01, coalesce(pct[2], 0) AS h02,
       coalesce(pct[3], 0) AS h03, coalesce(pct[4], 0) AS h04, coalesce(pct[5], 0) AS h05,
       coalesce(pct[6], 0) AS h06, coalesce(pct[7], 0) AS h07, coalesce(pct[8], 0) AS h08,
       coalesce(pct[9], 0) AS h09, coalesce(pct[10], 0) AS h10, coalesce(pct[11], 0) AS h11,
       coalesce(pct[12], 0) AS h12, coalesce(pct[13], 0) AS h13, coalesce(pct[14], 0) AS h14,
       coalesce(pct[15], 0) AS h15, coalesce(pct[16], 0) AS h16, coalesce(pct[17], 0) AS h17,
       coalesce(pct[18], 0) AS h18, coalesce(pct[19], 0) AS h19, coalesce(pct[20], 0) AS h20,
       coalesce(pct[21], 0) AS h21, coalesce(pct[22], 0) AS h22, coalesce(pct[23], 0) AS h23
FROM busiest JOIN ports ON code = destination_airport
