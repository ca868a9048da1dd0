WITH
requests AS (
    SELECT sr_type, sr_number, min(created_date) AS created, max(completion_days) AS d FROM request_history
    WHERE completion_days IS NOT NULL
    GROUP BY ALL
),
base AS (SELECT sr_type, avg(d) AS base_avg_days FROM requests WHERE year(created) = 2023 GROUP BY ALL),
months AS (
    SELECT
        sr_type, date_trunc('month', created)::DATE AS month_start, count(*) AS completed_count, sum(d) AS actual_days
    FROM requests
    WHERE year(created) = 2024
    GROUP BY ALL
)
SELECT
    *, completed_count * base_avg_days AS expected_days,
    (row_number() OVER (PARTITION BY sr_type ORDER BY round(actual_days - expected_days, 4) DESC, month_start))::INT
        AS driver_rank
FROM months JOIN base USING (sr_type)
