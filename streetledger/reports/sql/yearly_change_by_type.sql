WITH
requests AS (
    SELECT sr_type, year(created_date)::INT AS year_number, sr_number, max(completion_days) AS d
    FROM request_history
    GROUP BY ALL
),
yearly AS (SELECT sr_type, year_number, count(*) AS request_count, avg(d) AS avg_days FROM requests GROUP BY ALL)
SELECT
    y.*, earlier.request_count AS prior_count, earlier.avg_days AS prior_avg_days,
    y.request_count / prior_count AS count_ratio,
    CASE WHEN round(prior_avg_days, 6) > 0 THEN y.avg_days / prior_avg_days END AS days_ratio
FROM yearly AS y LEFT JOIN yearly AS earlier ON y.sr_type = earlier.sr_type AND y.year_number - 1 = earlier.year_number
