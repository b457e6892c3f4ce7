SELECT model_name, (permille // 10)::INT AS step, threshold, tp, fp, fn, precision, recall, f1,
       row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1 AS is_best
FROM grid_points WHERE permille % 10 = 0 AND permille <= 800
