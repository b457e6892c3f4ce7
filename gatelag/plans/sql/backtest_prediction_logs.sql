SELECT source, l.month, count(*) AS predictions, count(r) AS matched, avg(p) FILTER (r IS NOT NULL) AS mean_prob_delay,
       avg(r) AS observed_rate, avg(r * (1 - p) ^ 2 + (1 - r) * p ^ 2) AS brier
FROM (SELECT *, prob_delay AS p, list_transform([airline, origin_code, dest_code],
                 lambda code: upper(regexp_replace(code, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'))) AS codes
      FROM (SELECT 'api' AS source, * FROM api_log UNION ALL BY NAME SELECT 'dashboard' AS source, * FROM dashboard_log)
      WHERE NOT isnan(prob_delay) AND prob_delay BETWEEN 0 AND 1) l
LEFT JOIN (SELECT [airline, origin_airport, destination_airport] AS codes, month, day_of_week, avg(late) AS r
           FROM valid_flights GROUP BY ALL) USING (codes, month, day_of_week)
GROUP BY source, l.month
