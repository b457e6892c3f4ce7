SELECT DISTINCT side, code AS airport_code, city,
       CASE WHEN regexp_matches(city, '[^\s\v\x85\p{Z}]') THEN code || ' — ' || city ELSE code END AS label
FROM flight_sides JOIN ports USING (code)
