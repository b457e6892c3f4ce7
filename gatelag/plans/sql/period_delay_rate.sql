SELECT period, period_key AS sort_key, count(*) AS flights, sum(late)::BIGINT AS delayed, sum(1 - late)::BIGINT AS on_time,
       100 * sum(late) / count(*) AS pct_delayed, 100 * sum(sum(late)) OVER () / sum(count(*)) OVER () AS pct_overall,
       CASE WHEN pct_delayed < 15 THEN 'green' WHEN pct_delayed <= 25 THEN 'amber' ELSE 'red' END AS band
FROM valid_flights WHERE period IS NOT NULL GROUP BY period, period_key
