SELECT count(*) AS flights, count(*) FILTER (departure_delay > 15) AS delayed_departures,
       count(*) FILTER (late = 1) AS delayed_arrivals,
       coalesce(100 * avg(coalesce(departure_delay > 15, false)::INT), 0) AS pct_delayed_departures,
       coalesce(100 * avg(late), 0) AS pct_delayed_arrivals, coalesce(avg(arrival_delay) FILTER (late = 1), 0) AS mean_delay,
       coalesce(max(arrival_delay), 0) AS max_delay, coalesce(avg(distance), 0) AS mean_distance
FROM valid_flights
