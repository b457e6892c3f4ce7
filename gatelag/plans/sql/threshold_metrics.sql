SELECT *, (tp + tn) / (tn + fp + fn + tp) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT model_name, rule, threshold::DOUBLE AS threshold,
             count(*) FILTER (NOT flagged AND y = 0) AS tn, count(*) FILTER (flagged AND y = 0) AS fp,
             count(*) FILTER (NOT flagged AND y = 1) AS fn, count(*) FILTER (flagged AND y = 1) AS tp
      FROM (SELECT model_name, y, unnest(['default', 'service', 'planner']) AS rule, unnest([0.5, 0.4027, 0.423]) AS threshold,
                   unnest([score >= 0.5, score > 0.4027, score > 0.423]) AS flagged FROM usable_scores)
      GROUP BY ALL)
