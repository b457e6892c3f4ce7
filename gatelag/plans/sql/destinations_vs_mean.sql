SELECT *, CASE WHEN round(pct_delayed - mean_pct, 10) >= 0 THEN 'Mayor al promedio' ELSE 'Menor al promedio' END AS delay_level
FROM (SELECT destination_airport, count(*) AS flights, 100 * sum(late) / count(*) AS pct_delayed,
             avg(100 * sum(late) / count(*)) OVER () AS mean_pct FROM valid_flights GROUP BY destination_airport)
