SELECT month, period, month_name, period_key AS sort_key, count(*) AS flights, 100 * sum(late) / count(*) AS pct_delayed
FROM valid_flights WHERE month BETWEEN 1 AND 12 AND period IS NOT NULL GROUP BY ALL
