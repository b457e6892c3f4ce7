SELECT population, delayed, flights, round_even(10000 * flights / total, 0) / 100 AS pct, total / (2 * flights) AS balanced_weight,
       CASE WHEN delayed = 1 THEN greatest((total - flights) / flights, 1) ELSE 1 END AS ratio_weight
FROM (SELECT population, late AS delayed, count(*) AS flights, sum(count(*)) OVER (PARTITION BY population) AS total
      FROM (SELECT 'all' AS population, late FROM valid_flights UNION ALL SELECT 'train', late FROM training_flights)
      GROUP BY population, late)
