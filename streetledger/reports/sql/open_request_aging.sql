WITH waiting AS (
    SELECT *, DATE '2025-02-02' - created_date AS age FROM ({{history_with_sides}})
    WHERE age >= 0 AND sr_number NOT IN (SELECT sr_number FROM request_history WHERE completion_days IS NOT NULL)
)
SELECT
    sr_type, side,
    CASE
        WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365'
        ELSE '366+'
    END AS age_band,
    count(DISTINCT sr_number) AS open_count, max(age) AS oldest_days,
    first(sr_number ORDER BY age DESC, sr_number) AS oldest_request
FROM waiting
GROUP BY ALL
