SELECT
    latitude, longitude, sr_type, created_date::DATE AS created_day, count(DISTINCT sr_number) AS request_count,
    min(created_date) AS first_created, max(created_date) AS last_created,
    first(sr_number ORDER BY created_date, sr_number) AS first_request,
    count(DISTINCT sr_number) FILTER (closed_date >= created_date AND closed_date < created_date + INTERVAL 24 HOUR)
        AS quick_closures
FROM requests_raw
WHERE status IN ('Open', 'Completed') AND sr_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
HAVING request_count >= 2
