WITH picked AS (
    SELECT file_name, line_no, list_contains(names, 'MONTH') AS has_month,
           list_transform(['MONTH', 'DAY_OF_WEEK', 'AIRLINE', 'ORIGIN_AIRPORT', 'DESTINATION_AIRPORT',
                           'SCHEDULED_DEPARTURE', 'SCHEDULED_ARRIVAL', 'SCHEDULED_TIME', 'DISTANCE', 'DEPARTURE_DELAY',
                           'ARRIVAL_DELAY', 'FL_DATE'], lambda name: nullif(fields[list_position(names, name)], '')) AS texts
    FROM csv_rows JOIN csv_headers USING (file_name)
    WHERE usable AND NOT is_header AND closed AND len(fields) = len(names)
),
parsed AS (
    SELECT *, list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                 AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS numbers
    FROM picked
),
typed AS (SELECT *, list_transform(numbers, lambda x: CASE WHEN x = floor(x) THEN try_cast(x AS INT) END) AS ints FROM parsed)
SELECT file_name, line_no,
       CASE WHEN has_month THEN ints[1]
            WHEN regexp_full_match(texts[12], '\d{4}-\d\d-\d\d') THEN month(try_cast(texts[12] AS DATE))::INT END AS month,
       ints[2] AS day_of_week, texts[3] AS airline, texts[4] AS origin_airport, texts[5] AS destination_airport,
       ints[6] AS scheduled_departure, ints[7] AS scheduled_arrival, numbers[8] AS scheduled_time,
       numbers[9] AS distance, numbers[10] AS departure_delay, numbers[11] AS arrival_delay
FROM typed
