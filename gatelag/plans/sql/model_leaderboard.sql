SELECT model_name, cases, roc_auc, threshold, f1, accuracy, precision, recall,
       (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, f1 DESC, model_name))::INT AS place
FROM rank_sums
JOIN (SELECT * FROM grid_points WHERE permille % 10 = 0 AND permille <= 800
      QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1) USING (model_name)
