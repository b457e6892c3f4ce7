SELECT model_name, cases, positives, positives / cases AS no_skill, roc_auc, average_precision, pr_auc_trapezoid
FROM rank_sums
LEFT JOIN (SELECT model_name, sum(rise * precision) AS average_precision, sum(rise * (previous + precision) / 2) AS pr_auc_trapezoid
           FROM (SELECT *, recall - lag(recall, 1, 0) OVER downwards AS rise, lag(precision, 1, 1) OVER downwards AS previous
                 FROM curve_points WHERE positives > 0 WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC))
           GROUP BY model_name) USING (model_name)
