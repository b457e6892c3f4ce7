SELECT model_name, threshold, precision, recall, f1 FROM curve_points
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
