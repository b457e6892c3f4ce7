SELECT bin::INT AS bin, (64 * bin - 200) / 10 AS low, (64 * bin - 136) / 10 AS high, count(arrival_delay) AS flights
FROM range(50) bins(bin)
LEFT JOIN valid_flights ON arrival_delay >= (64 * bin - 200) / 10
    AND (arrival_delay < (64 * bin - 136) / 10 OR (bin = 49 AND arrival_delay = 300))
GROUP BY bins.bin
