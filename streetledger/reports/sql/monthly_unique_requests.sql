WITH months AS (SELECT DISTINCT date_trunc('month', calendar_date)::DATE AS month_start FROM ({{history_days}}))
SELECT
    month_start, count(DISTINCT sr_number) AS request_count,
    lag(request_count, 12) OVER (ORDER BY month_start) AS prior_year_count,
    (sum(request_count) OVER (PARTITION BY year(month_start) ORDER BY month_start))::BIGINT AS year_to_date
FROM months LEFT JOIN ({{history_with_sides}}) USING (month_start)
GROUP BY month_start
