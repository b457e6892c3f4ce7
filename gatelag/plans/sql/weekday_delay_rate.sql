SELECT day_of_week, ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][day_of_week] AS weekday_name,
       count(*) AS flights, sum(late)::BIGINT AS delayed, sum(1 - late)::BIGINT AS on_time, 100 * sum(late) / count(*) AS pct_delayed
FROM valid_flights WHERE day_of_week BETWEEN 1 AND 7 GROUP BY day_of_week
