WITH
requests AS (
    SELECT sr_type, year(created_date) AS y, max(completion_days) AS d FROM request_history
    WHERE completion_days IS NOT NULL AND y IN (2023, 2024)
    GROUP BY sr_type, y, sr_number
),
per_type AS (
    SELECT
        sr_type,
        count(*) FILTER (y = 2023) / nullif((SELECT count(*) FROM requests WHERE y = 2023), 0) AS base_share,
        count(*) FILTER (y = 2024) / nullif((SELECT count(*) FROM requests WHERE y = 2024), 0) AS next_share,
        avg(d) FILTER (y = 2023) AS base_avg_days,
        avg(d) FILTER (y = 2024) AS next_avg_days
    FROM requests
    GROUP BY sr_type
)
SELECT
    *, (next_share - base_share) * list_avg([base_avg_days, next_avg_days]) AS mix_effect_days,
    (base_share + next_share) / 2 * coalesce(next_avg_days - base_avg_days, 0) AS speed_effect_days
FROM per_type
