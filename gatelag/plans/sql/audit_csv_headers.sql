SELECT file_name, len(names)::INT AS header_fields, data_lines,
       coalesce(array_to_string(list_filter(wanted, lambda name: list_contains(names, name)), ','), '') AS present,
       coalesce(array_to_string(list_filter(wanted, lambda name: NOT list_contains(names, name)), ','), '') AS missing,
       usable
FROM csv_headers
JOIN (SELECT file_name, count(*) FILTER (NOT is_header AND line <> '') AS data_lines,
             ['MONTH', 'DAY_OF_WEEK', 'AIRLINE', 'ORIGIN_AIRPORT', 'DESTINATION_AIRPORT', 'SCHEDULED_DEPARTURE',
              'SCHEDULED_ARRIVAL', 'SCHEDULED_TIME', 'DISTANCE', 'DEPARTURE_DELAY', 'ARRIVAL_DELAY'] AS wanted
      FROM csv_rows GROUP BY file_name) USING (file_name)
