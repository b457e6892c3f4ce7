SELECT feature, category, n AS flights, d AS delayed,
       (d + 20 * g) / (n + 20) AS te_20, (d + 50 * g) / (n + 50) AS te_50, (d + 200 * g) / (n + 200) AS te_200
FROM (SELECT *, (SELECT avg(late) FROM training_flights) AS g
      FROM (SELECT feature, category, n, d FROM training_categories
            UNION SELECT feature, '<unknown>', 0, 0 FROM training_categories))
