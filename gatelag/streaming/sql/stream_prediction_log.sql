SELECT date_trunc('hour', timestamp_utc) AS hour_start, count(*) AS predictions,
       count(*) FILTER (if(isnan(prob_delay), NULL, prob_delay) > 0.4027) AS flagged,
       avg(if(isnan(prob_delay), NULL, prob_delay)) AS mean_prob_delay
FROM api_log GROUP BY hour_start
