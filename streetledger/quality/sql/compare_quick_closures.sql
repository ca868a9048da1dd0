WITH reports AS (
    SELECT
        sr_type,
        row_number() OVER (
            PARTITION BY latitude, longitude, sr_type, created_date::DATE ORDER BY created_date, sr_number
        ) > 1 AS is_repeat,
        CASE WHEN closed_date >= created_date THEN {{elapsed_days}} END AS d
    FROM ({{latest_requests}})
    WHERE status IN ('Open', 'Completed') AND sr_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT
    sr_type, is_repeat, count(*) AS request_count, count(d) AS closed_count, count(*) FILTER (d < 1) AS quick_count,
    quick_count / nullif(closed_count, 0) AS quick_share, avg(d) AS avg_days
FROM reports
GROUP BY sr_type, is_repeat
