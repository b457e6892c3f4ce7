SELECT scheme, status, sort_key, count(*) AS flights, 100 * count(*) / sum(count(*)) OVER (PARTITION BY scheme) AS pct
FROM (SELECT 'strict' AS scheme, coalesce(sign(arrival_delay) + 2, 4)::INT AS sort_key,
             ['Antes de tiempo', 'A tiempo', 'Retrasado', 'Sin dato'][sort_key] AS status FROM valid_flights
      UNION ALL
      SELECT 'rule15', CASE WHEN arrival_delay IS NULL THEN 3 ELSE late + 1 END AS sort_key,
             ['A tiempo (≤ 15 min)', 'Retrasado (> 15 min)', 'Sin dato'][sort_key] FROM valid_flights)
GROUP BY scheme, status, sort_key
