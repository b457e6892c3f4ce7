WITH members AS (
    SELECT dimension, member, count(*) AS total, sum(late)::BIGINT AS delayed
    FROM (SELECT late, unnest(['airline', 'weekday', 'period']) AS dimension,
                 unnest([airline, CASE WHEN day_of_week BETWEEN 1 AND 7 THEN day_of_week::VARCHAR END, period]) AS member
          FROM valid_flights)
    WHERE member IS NOT NULL GROUP BY dimension, member
)
SELECT dimension, member, status, flights, format('{:.1f}%', round_even(1000 * flights / total, 0) / 10) AS pct_text,
       format('{:,}', flights) || if(dimension = 'airline', '', chr(10) || '(' || pct_text || ')') AS caption
FROM (SELECT dimension, member, unnest(['Retrasados (> 15 min)', 'A tiempo (≤ 15 min)']) AS status,
             unnest([delayed, total - delayed]) AS flights, total FROM members)
