SELECT
    sr_number, sr_type, CASE WHEN completion_days IS NULL THEN 'Open' ELSE 'Completed' END AS status,
    created_date, completion_days, created_date + round(completion_days)::INT AS closed_date,
    CASE WHEN completion_days IS NULL THEN DATE '2025-11-02' - created_date END AS open_days,
    sr_category, sr_subcategory, street_address, area_number, latitude, longitude
FROM ({{stage_requests}})
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, created_date, sr_category, sr_subcategory, sr_type, completion_days IS NULL
    ORDER BY completion_days DESC, sr_number, area_number, street_address
) = 1
