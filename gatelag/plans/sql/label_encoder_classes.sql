SELECT feature, category, number IS NOT NULL AS seen_in_train,
       coalesce(number, count(number) OVER (PARTITION BY feature))::INT AS train_code,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS shared_code
FROM (SELECT DISTINCT feature, category FROM flight_categories) LEFT JOIN training_categories USING (feature, category)
