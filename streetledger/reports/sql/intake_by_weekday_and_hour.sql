SELECT
    origin, dayname(created_date) AS weekday_name, hour(created_date)::INT AS hour_number,
    count(DISTINCT sr_number) AS request_count,
    request_count / sum(request_count) OVER (PARTITION BY origin) AS origin_share
FROM requests_raw
GROUP BY origin, weekday_name, hour_number
