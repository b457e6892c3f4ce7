WITH classes AS (
    SELECT model_name, class::VARCHAR AS label,
           coalesce(avg((y = class)::INT) FILTER (predicted = class), 0) AS precision,
           coalesce(avg((predicted = class)::INT) FILTER (y = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, count(*) FILTER (y = class) AS support
    FROM (SELECT model_name, y, (score >= 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM usable_scores)
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM classes GROUP BY model_name
