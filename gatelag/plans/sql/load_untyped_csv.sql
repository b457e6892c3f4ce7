WITH lines AS (
    SELECT file_name, fields, closed AND len(fields) = len(names) AS good
    FROM csv_rows JOIN csv_headers USING (file_name) WHERE NOT is_header AND line != ''
),
sizes AS (SELECT file_name, count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad FROM lines GROUP BY 1),
cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
           regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_whole
    FROM (SELECT file_name, unnest(fields) AS cell, generate_subscripts(fields, 1) AS ordinal FROM lines WHERE good)
    WHERE cell NOT IN ('', 'NaN', 'nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None')
),
found AS (
    SELECT file_name, ordinal, count(*) AS non_null, min(number) AS lowest, max(number) AS highest,
           CASE WHEN bool_and(is_whole) THEN 'bigint' WHEN count(number) = count(*) THEN 'double' END AS numeric_type
    FROM cells GROUP BY file_name, ordinal
)
SELECT file_name, ordinal::INT AS ordinal, column_name, coalesce(numeric_type, 'string') AS data_type,
       coalesce(good, 0) AS row_count, coalesce(bad, 0) AS bad_lines, coalesce(non_null, 0) AS non_null,
       CASE WHEN numeric_type IS NOT NULL THEN lowest END AS min_value,
       CASE WHEN numeric_type IS NOT NULL THEN highest END AS max_value
FROM (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal FROM csv_headers)
LEFT JOIN sizes USING (file_name) LEFT JOIN found USING (file_name, ordinal)
