WITH plans AS (
    SELECT *, split_part(airline_label, ' — ', 1) AS airline, split_part(origin_label, ' — ', 1) AS origin_airport,
           string_split(destination_label, ' — ')[1] AS destination_airport
    FROM trip_plans
),
by_date AS (
    SELECT airline, origin_airport, destination_airport, month, day_of_week,
           {'level': 'month_weekday', 'miles': avg(distance), 'minutes': median(scheduled_time)} AS near
    FROM valid_flights GROUP BY ALL
),
by_route AS (
    SELECT airline, origin_airport, destination_airport,
           {'level': 'route', 'miles': avg(distance), 'minutes': median(scheduled_time)} AS wide
    FROM valid_flights GROUP BY ALL
),
matched AS (
    SELECT *, coalesce(near, wide) AS found,
           CASE WHEN destination_airport IS NULL OR destination_airport = origin_airport THEN 'no_destination'
                WHEN found['miles'] IS NULL OR found['minutes'] IS NULL THEN 'no_history' ELSE found['level'] END AS status
    FROM plans
    LEFT JOIN by_date USING (airline, origin_airport, destination_airport, month, day_of_week)
    LEFT JOIN by_route USING (airline, origin_airport, destination_airport)
),
timed AS (
    SELECT *, CASE WHEN status NOT LIKE 'no%' THEN found END AS used,
           ((60 * dep_hour + dep_minute + round_even(used['minutes'], 0)::INT) % 1440 + 1440) % 1440 AS arrival
    FROM matched
)
SELECT plan_id, status, airline, origin_airport AS origin_code, destination_airport AS dest_code, month, day_of_week,
       100 * dep_hour + dep_minute AS scheduled_dep, arrival // 60 * 100 + arrival % 60 AS scheduled_arr,
       used['minutes'] AS scheduled_time, used['miles'] AS distance
FROM timed
