WITH
requests AS (
    SELECT sr_type, year(created_date)::INT AS year_number, sr_number, max(completion_days) AS d FROM request_history
    WHERE completion_days IS NOT NULL
    GROUP BY ALL
),
sorted AS (
    SELECT sr_type, year_number, count(*) AS n, list(d ORDER BY d) AS ds, count(*) FILTER (d <= 7) AS within_week
    FROM requests
    GROUP BY ALL
)
SELECT
    sr_type, year_number, n AS completed_count, ds[(50 * n + 99) // 100] AS p50_days,
    ds[(90 * n + 99) // 100] AS p90_days, ds[(99 * n + 99) // 100] AS p99_days, within_week
FROM sorted
