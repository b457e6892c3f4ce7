WITH menu_labels AS (
    SELECT code, CASE WHEN regexp_matches(city, '[^\s\v\x85\p{Z}]') THEN code || ' — ' || city ELSE code END AS label FROM ports
)
SELECT DISTINCT airline, origin_airport, destination_airport, airline || ' — ' || c.name AS airline_label,
       o.label AS origin_label, d.label AS destination_label
FROM valid_flights
JOIN carriers c ON c.code = airline JOIN menu_labels o ON o.code = origin_airport JOIN menu_labels d ON d.code = destination_airport
WHERE origin_airport <> destination_airport
