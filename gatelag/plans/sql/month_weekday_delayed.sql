WITH cells AS (
    SELECT month, day_of_week, count(*) AS delayed FROM valid_flights
    WHERE late = 1 AND month BETWEEN 1 AND 12 AND day_of_week BETWEEN 1 AND 7 GROUP BY month, day_of_week
)
SELECT *, 100 * delayed / sum(delayed) OVER (PARTITION BY month) AS pct_of_parent FROM cells
UNION ALL
SELECT month, 0, sum(delayed)::BIGINT, 100 * sum(delayed) / sum(sum(delayed)) OVER () FROM cells GROUP BY month
