WITH
requests AS (
    SELECT sr_type, side, month_start, sr_number, max(completion_days) AS d FROM ({{history_with_sides}}) GROUP BY ALL
),
grid AS (
    SELECT DISTINCT sr_type, side, date_trunc('month', calendar_date)::DATE AS month_start
    FROM (SELECT DISTINCT sr_type, side FROM requests), ({{history_days}})
)
SELECT g.*, count(sr_number) AS request_count, avg(d) AS avg_days
FROM grid AS g LEFT JOIN requests AS r
    ON g.sr_type = r.sr_type AND g.side IS NOT DISTINCT FROM r.side AND g.month_start = r.month_start
GROUP BY ALL
