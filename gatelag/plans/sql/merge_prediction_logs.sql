SELECT source, timestamp_utc, airline, origin_code, origin_name, dest_code, dest_name, month, day_of_week,
       scheduled_dep, scheduled_arr, scheduled_time, distance, prob_delay,
       CASE WHEN scheduled_dep < 0 THEN 'N/A' ELSE printf('%02d:%02d:00', scheduled_dep // 100, scheduled_dep % 100) END AS dep_clock,
       CASE WHEN scheduled_arr < 0 THEN 'N/A' ELSE printf('%02d:%02d:00', scheduled_arr // 100, scheduled_arr % 100) END AS arr_clock
FROM (SELECT 'api' AS source, * FROM api_log UNION ALL BY NAME SELECT 'dashboard' AS source, * FROM dashboard_log)
