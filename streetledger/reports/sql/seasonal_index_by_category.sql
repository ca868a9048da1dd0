WITH
months AS (
    SELECT month(calendar_date)::INT AS month_number, count(*) AS day_count FROM ({{history_days}}) GROUP BY ALL
),
grid AS (SELECT * FROM (SELECT DISTINCT sr_category FROM request_history), months),
counts AS (
    SELECT g.*, count(DISTINCT sr_number) AS request_count
    FROM grid AS g LEFT JOIN request_history AS h
        ON g.sr_category IS NOT DISTINCT FROM h.sr_category AND month_number = month(created_date)
    GROUP BY ALL
)
SELECT
    *, request_count / day_count AS per_day,
    per_day / (sum(request_count) OVER category / sum(day_count) OVER category) AS seasonal_index
FROM counts
WINDOW category AS (PARTITION BY sr_category)
