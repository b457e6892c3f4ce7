SELECT model_name, precision >= 0.6 AS reached, threshold, precision, recall
FROM grid_points WHERE permille % 25 = 0 AND permille >= 100 AND (precision >= 0.6 OR permille = 500)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY precision >= 0.6 DESC, recall DESC, threshold) = 1
