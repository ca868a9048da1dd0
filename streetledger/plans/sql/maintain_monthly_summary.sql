WITH requests AS (
    SELECT date_trunc('month', created_date)::DATE AS month_start, side, sr_type, sr_number, max(completion_days) AS d
    FROM ({{replace_history_tail}}) LEFT JOIN area_population USING (area_number)
    GROUP BY ALL
)
SELECT month_start, side, sr_type, count(*) AS request_count, count(d) AS completed_count, avg(d) AS avg_days
FROM requests
GROUP BY ALL
