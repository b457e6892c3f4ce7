-- NaN is always found with isnan: DuckDB prunes comparisons by Parquet statistics, which leave NaN out.
WITH carriers AS (
    SELECT upper(regexp_replace(iata_code, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS code, airline AS name
    FROM airlines
),
corrections(code, latitude, longitude) AS (
    VALUES ('ECP', 30.357106, -85.795414), ('PBG', 44.6509, -73.4681), ('UST', 29.9592, -81.3398)
),
ports AS (
    SELECT code, airport AS name, city, state, country,
           coalesce(c.latitude::DOUBLE, if(isnan(a.latitude), NULL, a.latitude)) AS lat,
           coalesce(c.longitude::DOUBLE, if(isnan(a.longitude), NULL, a.longitude)) AS lon,
           c.latitude IS NOT NULL AS patched
    FROM (SELECT upper(regexp_replace(iata_code, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS code, * FROM airports) a
    LEFT JOIN corrections c USING (code)
),
normalised AS (
    SELECT * REPLACE (
        upper(regexp_replace(airline, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS airline,
        upper(regexp_replace(origin_airport, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS origin_airport,
        upper(regexp_replace(destination_airport, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS destination_airport,
        if(isnan(departure_delay), NULL, departure_delay) AS departure_delay,
        if(isnan(arrival_delay), NULL, arrival_delay) AS arrival_delay,
        if(isnan(scheduled_time), NULL, scheduled_time) AS scheduled_time,
        if(isnan(distance), NULL, distance) AS distance),
        list_filter([
            CASE WHEN if(isnan(airline_delay), NULL, airline_delay) > 0 THEN 'Aerolínea' END,
            CASE WHEN if(isnan(late_aircraft_delay), NULL, late_aircraft_delay) > 0 THEN 'Aeronave llegada tardía' END,
            CASE WHEN if(isnan(weather_delay), NULL, weather_delay) > 0 THEN 'Clima' END,
            CASE WHEN if(isnan(security_delay), NULL, security_delay) > 0 THEN 'Seguridad' END,
            CASE WHEN if(isnan(air_system_delay), NULL, air_system_delay) > 0 THEN 'Sistema aéreo (NAS)' END
        ], lambda cause: cause IS NOT NULL) AS cause_names,
        CASE WHEN scheduled_departure IS NOT NULL THEN least(greatest(scheduled_departure // 100, 0), 23) * 60
            + least((scheduled_departure % 100 + 100) % 100, 59) END AS dep_minute_of_day,
        CASE WHEN scheduled_arrival IS NOT NULL THEN least(greatest(scheduled_arrival // 100, 0), 23) * 60
            + least((scheduled_arrival % 100 + 100) % 100, 59) END AS arr_minute_of_day
    FROM flights
),
judged AS (
    SELECT *,
           NOT coalesce(airline IN (SELECT code FROM carriers), false) AS unknown_airline,
           NOT coalesce(origin_airport IN (SELECT code FROM ports), false) AS unknown_origin,
           NOT coalesce(destination_airport IN (SELECT code FROM ports), false) AS unknown_destination,
           coalesce(arrival_delay > 15, false)::INT AS late
    FROM normalised
),
received_flights AS (
    SELECT *, cancelled = 0 AND diverted = 0 AND NOT (unknown_airline OR unknown_origin OR unknown_destination) AS is_valid
    FROM judged
),
valid_flights AS (
    SELECT *,
           origin_airport || '_' || destination_airport AS ruta,
           CASE WHEN month BETWEEN 1 AND 9 THEN 'train' WHEN month BETWEEN 10 AND 12 THEN 'valid' END AS split,
           arr_minute_of_day // 360 + 1 AS period_key,
           ['Madrugada', 'Mañana', 'Tarde', 'Noche'][arr_minute_of_day // 360 + 1] AS period,
           CASE WHEN month BETWEEN 1 AND 12 THEN ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio',
               'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month] ELSE 'Desconocido' END AS month_name,
           CASE WHEN arrival_delay IS NULL THEN 'Desconocido' WHEN arrival_delay <= 0 THEN 'Sin retraso'
                WHEN len(cause_names) = 0 THEN 'Retraso sin causa reportada'
                ELSE array_to_string(cause_names, ' - ') END AS reason
    FROM received_flights WHERE is_valid
),
training_flights AS (SELECT * FROM valid_flights WHERE split = 'train'),
placed_flights AS (
    SELECT f.*,
           CASE WHEN isfinite(o.lat + o.lon + d.lat + d.lon) THEN 2 * 6371 * asin(sqrt(least(1,
               sin(radians(d.lat - o.lat) / 2) ^ 2
               + cos(radians(o.lat)) * cos(radians(d.lat)) * sin(radians(d.lon - o.lon) / 2) ^ 2))) END AS km
    FROM valid_flights f JOIN ports o ON o.code = origin_airport JOIN ports d ON d.code = destination_airport
),
flight_sides AS (
    SELECT 'origin' AS side, origin_airport AS code, airline, late FROM valid_flights
    UNION ALL SELECT 'destination', destination_airport, airline, late FROM valid_flights
),
flight_categories AS (
    SELECT split, late, unnest(['airline', 'origin_airport', 'destination_airport', 'ruta']) AS feature,
           unnest([airline, origin_airport, destination_airport, ruta]) AS category
    FROM valid_flights WHERE split IS NOT NULL
),
training_categories AS (
    SELECT feature, category, count(*) AS n, sum(late)::BIGINT AS d,
           (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS number
    FROM flight_categories WHERE split = 'train' GROUP BY feature, category
),
training_moments AS (
    SELECT feature, count(x) AS non_null, round(favg(x), 12) AS mean,
           CASE WHEN round(stddev_pop(x), 12) = 0 THEN 1 ELSE round(stddev_pop(x), 12) END AS scale
    FROM (SELECT unnest(['month', 'day_of_week', 'salida_sin', 'salida_cos', 'llegada_sin', 'llegada_cos',
                         'month_sin', 'month_cos', 'scheduled_time', 'distance']) AS feature, unnest(range(10)) AS slot)
    LEFT JOIN (
        SELECT unnest(range(10)) AS slot,
               unnest([month, day_of_week, sin(pi() * dep_minute_of_day / 720), cos(pi() * dep_minute_of_day / 720),
                       sin(pi() * arr_minute_of_day / 720), cos(pi() * arr_minute_of_day / 720),
                       sin(pi() * month / 6), cos(pi() * month / 6), scheduled_time, distance]) AS x
        FROM training_flights) USING (slot)
    GROUP BY feature
),
request_bodies AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM api_requests
),
request_fields AS (
    SELECT request_id, doc, field, position, json_extract_string(doc, field) AS sent,
           CASE WHEN regexp_full_match(sent, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(sent AS DOUBLE)
                WHEN sent IS NULL AND field = 'scheduled_arrival' THEN 0 END AS number,
           coalesce(CASE WHEN position BETWEEN 3 AND 5 THEN json_type(doc, field) = 'VARCHAR'
                         WHEN position >= 8 THEN number > 0 AND isfinite(number)
                         ELSE number = floor(number) AND number BETWEEN low AND high END, false) AS good
    FROM (SELECT *, unnest(range(1, 10)) AS position,
                 unnest(['month', 'day_of_week', 'airline', 'origin_airport', 'destination_airport',
                         'scheduled_departure', 'scheduled_arrival', 'scheduled_time', 'distance']) AS field,
                 unnest([1, 1, NULL, NULL, NULL, 0, 0]) AS low, unnest([12, 7, NULL, NULL, NULL, 2359, 2359]) AS high
          FROM request_bodies)
),
judged_requests AS (
    SELECT request_id, accepted, failures, numbers[1]::INT AS month, numbers[2]::INT AS day_of_week,
           texts[3] AS airline, texts[4] AS origin_airport, texts[5] AS destination_airport,
           numbers[6]::INT AS scheduled_departure, numbers[7]::INT AS scheduled_arrival,
           numbers[8] AS scheduled_time, numbers[9] AS distance
    FROM (SELECT request_id, bool_and(good) AS accepted,
                 CASE WHEN doc IS NULL THEN 'body'
                      ELSE coalesce(string_agg(field, ',' ORDER BY position) FILTER (NOT good), '') END AS failures,
                 CASE WHEN bool_and(good) THEN list(number ORDER BY position) END AS numbers,
                 CASE WHEN bool_and(good) THEN list(sent ORDER BY position) END AS texts
          FROM request_fields GROUP BY request_id, doc)
),
csv_rows AS (
    SELECT file_name, line_no, line, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"][^,]*|),)+') AS closed,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM flight_csv_lines
),
csv_headers AS (
    SELECT file_name, fields AS names,
           list_has_all(fields, ['AIRLINE', 'ORIGIN_AIRPORT', 'DESTINATION_AIRPORT', 'SCHEDULED_DEPARTURE', 'ARRIVAL_DELAY'])
               AND list_has_any(fields, ['MONTH', 'FL_DATE']) AS usable
    FROM csv_rows WHERE is_header
),
usable_scores AS (SELECT * FROM holdout_scores WHERE y IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1),
curve_points AS (
    SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(positives, 0), 0) AS recall,
           2 * tp / (tp + fp + positives) AS f1
    FROM (SELECT model_name, score AS threshold,
                 (sum(sum(y)) OVER downwards)::BIGINT AS tp, (sum(sum(1 - y)) OVER downwards)::BIGINT AS fp,
                 (sum(sum(y)) OVER whole)::BIGINT AS positives, (sum(sum(1 - y)) OVER whole)::BIGINT AS negatives
          FROM usable_scores GROUP BY model_name, score
          WINDOW whole AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY score DESC))
),
rank_sums AS (
    SELECT model_name, count(*) AS cases, sum(y)::BIGINT AS positives,
           (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
                    + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank FROM usable_scores)
    GROUP BY model_name
),
grid_points AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (SELECT model_name, permille, permille / 1000 AS threshold,
                 count(*) FILTER (score >= permille / 1000 AND y = 1) AS tp,
                 count(*) FILTER (score >= permille / 1000 AND y = 0) AS fp,
                 count(*) FILTER (score < permille / 1000 AND y = 1) AS fn,
                 count(*) FILTER (score < permille / 1000 AND y = 0) AS tn
          FROM (SELECT *, unnest(range(50, 901, 5)) AS permille FROM usable_scores) GROUP BY model_name, permille)
)
