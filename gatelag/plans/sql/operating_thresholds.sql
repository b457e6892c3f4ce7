WITH from_curve AS (
    SELECT model_name, min(threshold) FILTER (precision >= 0.3) AS precise, max(threshold) FILTER (recall >= 0.7) AS thorough
    FROM curve_points GROUP BY model_name
),
from_positives AS (
    SELECT model_name, sorted[tenths // 10 + 1] AS low, low + tenths % 10 / 10 * coalesce(sorted[tenths // 10 + 2] - low, 0) AS quantile
    FROM (SELECT model_name, list(score ORDER BY score) AS sorted, 7 * (count(*) - 1) AS tenths
          FROM usable_scores WHERE y = 1 GROUP BY model_name)
),
chosen AS (
    SELECT model_name, unnest(['precision_30', 'recall_70', 'positive_q70']) AS rule, unnest([precise, thorough, quantile]) AS threshold
    FROM from_curve LEFT JOIN from_positives USING (model_name)
)
SELECT model_name, rule, threshold, sum((score >= threshold)::INT)::BIGINT AS flagged,
       avg(y) FILTER (score >= threshold) AS precision, avg((score >= threshold)::INT) FILTER (y = 1) AS recall
FROM chosen JOIN usable_scores USING (model_name) GROUP BY ALL
