SELECT model_name, highest_threshold IS NOT NULL AS reached, threshold, highest_threshold, tn, fp, fn, tp,
       accuracy, precision, recall, f1
FROM (SELECT *, max(CASE WHEN permille <= 400 AND recall >= 0.7::DOUBLE THEN threshold END)
                    OVER (PARTITION BY model_name) AS highest_threshold FROM grid_points)
WHERE if(highest_threshold IS NULL, permille % 10 = 0 AND permille <= 500, threshold <= highest_threshold)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY if(highest_threshold IS NULL, f1, 0) DESC, threshold) = 1
