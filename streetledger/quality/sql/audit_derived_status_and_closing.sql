SELECT
    status AS source_status, CASE WHEN closed_date IS NULL THEN 'Open' ELSE 'Completed' END AS derived_status,
    (created_date::DATE + round({{rounded_days}})::INT - closed_date::DATE)::INT AS drift_days,
    count(*) AS row_count, count(DISTINCT sr_number) AS request_count
FROM requests_raw
WHERE status IN ('Open', 'Completed')
GROUP BY ALL
