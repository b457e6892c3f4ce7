SELECT * REPLACE (CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type)
FROM (
    SELECT 'flights' AS table_name, column_name, ordinal, data_type, (SELECT count(*) FROM flights) AS row_count, non_null
    FROM (UNPIVOT (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE)), NULL, COLUMNS(*)))
                   FROM flights) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    JOIN (SELECT column_name, (row_number() OVER ())::INT AS ordinal, column_type AS data_type FROM (DESCRIBE flights)) USING (column_name)
    UNION ALL
    SELECT 'airports' AS table_name, column_name, ordinal, data_type, (SELECT count(*) FROM airports) AS row_count, non_null
    FROM (UNPIVOT (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE)), NULL, COLUMNS(*)))
                   FROM airports) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    JOIN (SELECT column_name, (row_number() OVER ())::INT AS ordinal, column_type AS data_type FROM (DESCRIBE airports)) USING (column_name)
    UNION ALL
    SELECT 'airlines' AS table_name, column_name, ordinal, data_type, (SELECT count(*) FROM airlines) AS row_count, non_null
    FROM (UNPIVOT (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE)), NULL, COLUMNS(*)))
                   FROM airlines) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    JOIN (SELECT column_name, (row_number() OVER ())::INT AS ordinal, column_type AS data_type FROM (DESCRIBE airlines)) USING (column_name)
)
