SELECT column_name, count(x) AS non_null, min(x) AS min_value, max(x) AS max_value,
       CASE WHEN slot >= 7 THEN 'float'
            WHEN count(x) = 0 OR (min(x) >= -128 AND max(x) <= 127) THEN 'tinyint'
            WHEN min(x) >= -32768 AND max(x) <= 32767 THEN 'smallint' ELSE 'int' END AS narrow_type
FROM (SELECT unnest(range(11)) AS slot,
             unnest(['month', 'day', 'day_of_week', 'scheduled_departure', 'departure_time', 'scheduled_arrival',
                     'arrival_time', 'departure_delay', 'scheduled_time', 'distance', 'arrival_delay']) AS column_name)
LEFT JOIN (SELECT unnest(range(11)) AS slot,
                  unnest([month, day, day_of_week, scheduled_departure, departure_time, scheduled_arrival,
                          arrival_time, departure_delay, scheduled_time, distance, arrival_delay]) AS x
           FROM valid_flights) USING (slot)
GROUP BY slot, column_name
