SELECT month, day, count(*) AS received, count(*) FILTER (is_valid) AS kept, count(*) FILTER (NOT is_valid) AS dropped,
       count(*) FILTER (is_valid AND late = 1) AS delayed
FROM received_flights GROUP BY month, day
