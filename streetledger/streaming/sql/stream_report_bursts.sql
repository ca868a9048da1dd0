WITH
marked AS (
    SELECT *, coalesce(created_date > lag(created_date) OVER site + INTERVAL 60 MINUTE, true) AS starts_burst
    FROM requests_raw
    WHERE sr_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW site AS (PARTITION BY sr_type, latitude, longitude ORDER BY created_date)
),
numbered AS (
    SELECT *, sum(starts_burst::INT) OVER (PARTITION BY sr_type, latitude, longitude ORDER BY created_date) AS burst
    FROM marked
)
SELECT
    sr_type, latitude, longitude, min(created_date) AS first_created, max(created_date) AS last_created,
    count(DISTINCT sr_number) AS request_count
FROM numbered
GROUP BY sr_type, latitude, longitude, burst
HAVING request_count >= 3
